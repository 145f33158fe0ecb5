"""Ad-hoc queries against plain SQL stating their results."""

import pytest

from ledgerwise.plans import adhoc, adhoc_sql
from ledgerwise.functions.frames import DataCheckError
from tests.compare import assert_same, duck

CASES = [
    (adhoc.agg_collect_distinct, adhoc_sql.AGG_COLLECT_DISTINCT_SQL),
    (adhoc.agg_conditional, adhoc_sql.AGG_CONDITIONAL_SQL),
    (adhoc.agg_count_having, adhoc_sql.AGG_COUNT_HAVING_SQL),
    (adhoc.agg_distinct, adhoc_sql.AGG_DISTINCT_SQL),
    (adhoc.agg_global_sum, adhoc_sql.AGG_GLOBAL_SUM_SQL),
    (adhoc.agg_group_min, adhoc_sql.AGG_GROUP_MIN_SQL),
    (adhoc.agg_group_sum, adhoc_sql.AGG_GROUP_SUM_SQL),
    (adhoc.agg_multi, adhoc_sql.AGG_MULTI_SQL),
    (adhoc.window_lag, adhoc_sql.WINDOW_LAG_SQL),
    (adhoc.window_running_sum, adhoc_sql.WINDOW_RUNNING_SUM_SQL),
    (adhoc.sort_ascending, adhoc_sql.SORT_ASCENDING_SQL),
    (adhoc.top_k, adhoc_sql.TOP_K_SQL),
    (adhoc.filter_compound, adhoc_sql.FILTER_COMPOUND_SQL),
    (adhoc.filter_in_list, adhoc_sql.FILTER_IN_LIST_SQL),
    (adhoc.filter_not_null, adhoc_sql.FILTER_NOT_NULL_SQL),
    (adhoc.filter_time_window, adhoc_sql.FILTER_TIME_WINDOW_SQL),
    (adhoc.project_rename, adhoc_sql.PROJECT_RENAME_SQL),
    (adhoc.conditional_update, adhoc_sql.CONDITIONAL_UPDATE_SQL),
    (adhoc.fill_nulls, adhoc_sql.FILL_NULLS_SQL),
    (adhoc.join_anti, adhoc_sql.JOIN_ANTI_SQL),
    (adhoc.join_asof_nearest, adhoc_sql.JOIN_ASOF_NEAREST_SQL),
    (adhoc.join_case_folded, adhoc_sql.JOIN_CASE_FOLDED_SQL),
    (adhoc.join_cross, adhoc_sql.JOIN_CROSS_SQL),
    (adhoc.join_interval, adhoc_sql.JOIN_INTERVAL_SQL),
    (adhoc.join_left_composite, adhoc_sql.JOIN_LEFT_COMPOSITE_SQL),
    (adhoc.join_left_lookup, adhoc_sql.JOIN_LEFT_LOOKUP_SQL),
    (adhoc.join_range_since, adhoc_sql.JOIN_RANGE_SINCE_SQL),
    (adhoc.union_by_name, adhoc_sql.UNION_BY_NAME_SQL),
    (adhoc.union_distinct, adhoc_sql.UNION_DISTINCT_SQL),
    (adhoc.set_except, adhoc_sql.SET_EXCEPT_SQL),
    (adhoc.fn_date_arithmetic, adhoc_sql.FN_DATE_ARITHMETIC_SQL),
    (adhoc.fn_date_parse_format, adhoc_sql.FN_DATE_PARSE_FORMAT_SQL),
    (adhoc.fn_first_present, adhoc_sql.FN_FIRST_PRESENT_SQL),
    (adhoc.fn_map_lookup, adhoc_sql.FN_MAP_LOOKUP_SQL),
    (adhoc.fn_money_arithmetic, adhoc_sql.FN_MONEY_ARITHMETIC_SQL),
    (adhoc.fn_string, adhoc_sql.FN_STRING_SQL),
    (adhoc.fn_time_distance, adhoc_sql.FN_TIME_DISTANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.01"
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_rows(spark, data_dir, job, sql):
    """The odd tables: nulls, repeated rows and keys, and a game map that breaks a rule."""
    folder = f"{data_dir}/odd"
    try:
        result = job(spark, folder)
    except DataCheckError as err:
        assert "game type is listed under two wallet keys" in str(err)
        return
    assert_same(result, duck(folder), sql)
