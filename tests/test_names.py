import pytest

from tablewright.functions import names


def test_strip_sanitize_snake():
    assert names.strip_quotes("'a\"b'") == "ab"
    assert names.sanitize("a b\t(c)[d]=e-f%g<h/i+j;k{l}") == "a_b_c_d_e_f_g_h_i_j_k_l_"
    assert names.sanitize("a  -- b") == "a_b"
    assert names.snake_case("UserID") == "user_i_d"
    assert names.snake_case("UserID", ["ID"]) == "user_id"
    assert names.snake_case("DeliveryStartUTC", ["UTC"]) == "delivery_start_utc"
    assert names.snake_case("ValueMW", ["MW"]) == "value_mw"
    # Letters of an acronym inside an ordinary word are left alone.
    assert names.snake_case("multi_day", ["ID"]) == "multi_day"
    assert names.snake_case("run_id_", ["ID"]) == "run_id_"
    assert names.snake_case("already_clean", ["ID", "UTC", "MW"]) == "already_clean"


def test_pascal_case():
    assert names.pascal_case("run_id") == "RunID"
    assert names.pascal_case("delivery_start_utc") == "DeliveryStartUtc"
    assert names.pascal_case("value_mw") == "ValueMw"


def test_clean_frame_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["'Run ID'", "Delivery-Start(UTC)", "value_mw"])
    out = names.clean_staging_names(df, ["ID", "UTC", "MW"])
    assert out.columns == ["run_id", "delivery_start_utc_", "value_mw"]
    pascal = names.names_pascal_case(spark.createDataFrame([(1, 2)], ["run_id", "updated_at"]))
    assert pascal.columns == ["RunID", "updated_at"]


def test_name_collision_is_refused(spark):
    df = spark.createDataFrame([(1, 2)], ["A b", "a_b"])
    with pytest.raises(ValueError):
        names.names_lower_case(names.names_sanitize(df))
