"""Every report against its DuckDB reference statement over the same tables."""

import pytest

from oficina.plans import reports as r
from tests.compare import assert_same_rows
from tests.conftest import scale_dir

CASES = [
    (r.student_profile, r.STUDENT_PROFILE_SQL),
    (r.active_classes, r.ACTIVE_CLASSES_SQL),
    (r.staff_with_role, r.STAFF_WITH_ROLE_SQL),
    (r.grant_balance, r.GRANT_BALANCE_SQL),
    (r.grant_utilization, r.GRANT_UTILIZATION_SQL),
    (r.class_occupancy, r.CLASS_OCCUPANCY_SQL),
    (r.institution_headcount, r.INSTITUTION_HEADCOUNT_SQL),
    (r.active_students_by_sex, r.ACTIVE_STUDENTS_BY_SEX_SQL),
    (r.staff_above_salary, r.STAFF_ABOVE_SALARY_SQL),
    (r.justified_absences, r.JUSTIFIED_ABSENCES_SQL),
    (r.class_roster, r.CLASS_ROSTER_SQL),
    (r.large_grants, r.LARGE_GRANTS_SQL),
    (r.attendance_history, r.ATTENDANCE_HISTORY_SQL),
    (r.expense_detail, r.EXPENSE_DETAIL_SQL),
    (r.financial_report, r.FINANCIAL_REPORT_SQL),
    (r.payroll_report, r.PAYROLL_REPORT_SQL),
    (r.monthly_attendance_rate, r.MONTHLY_ATTENDANCE_RATE_SQL),
    (r.expenses_by_category, r.EXPENSES_BY_CATEGORY_SQL),
    (r.payroll_by_contract, r.PAYROLL_BY_CONTRACT_SQL),
    (r.enrollments_by_status, r.ENROLLMENTS_BY_STATUS_SQL),
    (r.students_by_age, r.STUDENTS_BY_AGE_SQL),
    (r.staff_by_salary, r.STAFF_BY_SALARY_SQL),
    (r.students_in_large_classes, r.STUDENTS_IN_LARGE_CLASSES_SQL),
    (r.staff_paid_in_month, r.STAFF_PAID_IN_MONTH_SQL),
    (r.students_with_absences, r.STUDENTS_WITH_ABSENCES_SQL),
    (r.grants_above_average, r.GRANTS_ABOVE_AVERAGE_SQL),
    (r.absence_outliers, r.ABSENCE_OUTLIERS_SQL),
    (r.absences_by_class, r.ABSENCES_BY_CLASS_SQL),
    (r.staff_above_role_average, r.STAFF_ABOVE_ROLE_AVERAGE_SQL),
    (r.attendance_ranking, r.ATTENDANCE_RANKING_SQL),
    (r.staff_cost, r.STAFF_COST_SQL),
    (r.class_demographics, r.CLASS_DEMOGRAPHICS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, duck, fn, sql, sf):
    root = scale_dir(sf)
    assert_same_rows(fn(spark, root), duck(root), sql)
