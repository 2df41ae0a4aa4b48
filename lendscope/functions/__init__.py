"""Column expressions: each returns a ``Column`` and runs inside whole-stage codegen."""

from lendscope.functions.amounts import (financed_percent, flag_total, guarded_ratio, negative_flag,
                                         positive_flag, ratio, safe_log, zero_flag)
from lendscope.functions.bureau import risk_band, risk_level
from lendscope.functions.dates import age_years, fix_century, parse_dmy, whole_months
from lendscope.functions.hashing import seeded_hash
from lendscope.functions.tenure import months_to_years, tenure_months, tenure_years

__all__ = ["financed_percent", "flag_total", "guarded_ratio", "negative_flag", "positive_flag", "ratio",
           "safe_log", "zero_flag", "risk_band", "risk_level", "age_years", "fix_century", "parse_dmy",
           "whole_months", "seeded_hash", "months_to_years", "tenure_months", "tenure_years"]
