import pytest

from pvflow.plans import traffic_tables as tt
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (tt.traffic_table_reload, tt.TRAFFIC_TABLE_RELOAD_SQL),
    (tt.hourly_traffic_families_load, tt.HOURLY_TRAFFIC_FAMILIES_LOAD_SQL),
    (tt.traffic_cells, tt.TRAFFIC_CELLS_SQL),
    (tt.traffic_hour_gaps, tt.TRAFFIC_HOUR_GAPS_SQL),
    (tt.hourly_traffic_validation, tt.HOURLY_TRAFFIC_VALIDATION_SQL),
    (tt.traffic_reconcile, tt.TRAFFIC_RECONCILE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), d, sql)
