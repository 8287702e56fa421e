"""The school x year panel schema that every vintage is conformed to."""

from __future__ import annotations

TEXT_COLUMNS = ["school_id", "school_name", "district", "county", "school_type", "grades_served"]

TARGETS = ["y_chronic_abs", "y_ela_prof", "y_grad_4yr", "y_math_prof"]

FEATURES = [
    "x_ap_coursework", "x_attendance_rate", "x_dropout_rate", "x_enrollment",
    "x_mobility_rate", "x_pct_asian", "x_pct_black", "x_pct_el", "x_pct_hispanic",
    "x_pct_homeless", "x_pct_iep", "x_pct_low_income", "x_pct_white",
    "x_suspension_rate", "x_teacher_attendance", "x_teacher_retention",
]

MEASURES = TARGETS + FEATURES

PANEL_COLUMNS = TEXT_COLUMNS + ["year"] + MEASURES

PANEL_TYPES = {**{c: "string" for c in TEXT_COLUMNS}, "year": "int", **{c: "double" for c in MEASURES}}

PCT_COLUMNS = ["x_pct_white", "x_pct_black", "x_pct_hispanic", "x_pct_asian", "x_pct_low_income"]

ENTITY = "school_id"
PERIOD = "year"
