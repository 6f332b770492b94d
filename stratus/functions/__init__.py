"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from stratus.functions.calendar import add_calendar, day_of_week, is_weekend, lookback_window
from stratus.functions.flags import FLAG_RULES, add_flags, flag
from stratus.functions.parsing import (
    city_from_file,
    coerce_measure,
    date_status,
    is_numeral,
    parse_iso_date,
    snapshot_name,
)
from stratus.functions.stats import (
    chi_square_p_value,
    f_upper_tail,
    percent_label,
    regularized_beta,
    regularized_gamma_q,
    t_two_sided_p_value,
)

__all__ = [
    "FLAG_RULES", "add_calendar", "add_flags", "chi_square_p_value", "city_from_file",
    "coerce_measure", "date_status", "day_of_week", "f_upper_tail", "flag", "is_numeral",
    "is_weekend", "lookback_window", "parse_iso_date", "percent_label", "regularized_beta",
    "regularized_gamma_q", "snapshot_name", "t_two_sided_p_value",
]
