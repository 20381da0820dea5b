import pytest

from pvflow.plans import installs
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (installs.install_row_keys, installs.INSTALL_ROW_KEYS_SQL),
    (installs.install_id_audit, installs.INSTALL_ID_AUDIT_SQL),
    (installs.install_key_collisions, installs.INSTALL_KEY_COLLISIONS_SQL),
    (installs.earliest_install_per_triple, installs.EARLIEST_INSTALL_PER_TRIPLE_SQL),
    (installs.repeated_install_reports, installs.REPEATED_INSTALL_REPORTS_SQL),
    (installs.daily_package_reports, installs.DAILY_PACKAGE_REPORTS_SQL),
    (installs.package_device_reach_topk, installs.PACKAGE_DEVICE_REACH_TOPK_SQL),
    (installs.device_first_seen, installs.DEVICE_FIRST_SEEN_SQL),
    (installs.install_report_validation, installs.INSTALL_REPORT_VALIDATION_SQL),
    (installs.first_install_lookup_load, installs.FIRST_INSTALL_LOOKUP_LOAD_SQL),
    (installs.first_install_audit_load, installs.FIRST_INSTALL_AUDIT_LOAD_SQL),
    (installs.lookup_cell_encode, installs.LOOKUP_CELL_ENCODE_SQL),
    (installs.lookup_cell_readback, installs.LOOKUP_CELL_READBACK_SQL),
    (installs.lookup_merge_load, installs.LOOKUP_MERGE_LOAD_SQL),
    (installs.lookup_load_diff, installs.LOOKUP_LOAD_DIFF_SQL),
    (installs.install_lookup_daily_refresh, installs.INSTALL_LOOKUP_DAILY_REFRESH_SQL),
    (installs.device_identity_groups, installs.DEVICE_IDENTITY_GROUPS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), d, sql)
