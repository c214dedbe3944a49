"""Reports over people, alerts and invoices against their reference statements."""

import pytest

from oficina.plans import people as p
from tests.compare import assert_same_rows, normalized
from tests.conftest import scale_dir

NAMES = ["student_guardians", "guardians_of_many", "family_pairs", "screen_family_links", "validate_contacts",
         "student_teachers", "teacher_classes", "invoices_by_due_date", "open_severe_alerts", "active_alert_report",
         "student_report"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference(spark, duck, name, sf):
    root = scale_dir(sf)
    assert assert_same_rows(getattr(p, name)(spark, root), duck(root), getattr(p, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["invoices_by_due_date", "open_severe_alerts", "active_alert_report"])
def test_row_order(spark, duck, name):
    root = scale_dir("sf0.01")
    got = getattr(p, name)(spark, root).collect()
    assert normalized(got) == normalized(duck(root).sql(getattr(p, f"{name.upper()}_SQL")).fetchall())
