-- Every catalogue row with the constant licence.
SELECT *, 'internal-use-only' AS license FROM curves
