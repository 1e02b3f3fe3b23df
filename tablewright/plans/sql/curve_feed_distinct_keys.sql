-- Distinct business keys of the feed.
SELECT DISTINCT vendor, curve_name FROM curve_feed
