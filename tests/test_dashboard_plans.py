from starkiln.plans.logistics.dashboard import fleet_overview
from tests.support import physical_plan


def test_fleet_overview_scans_events_once(spark, small_dir):
    assert physical_plan(fleet_overview(spark, small_dir)).count("FileScan") == 1
