"""Expressions over loan and bureau amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan and bureau amounts that get zero and negative flags, in report order.
FLAGGED_AMOUNTS = ["disbursed_amount", "asset_cost", "pri_sanctioned", "pri_disbursed", "pri_balance",
                   "sec_sanctioned", "sec_disbursed", "sec_balance", "pri_instalment", "sec_instalment"]

# Counts and bureau amounts turned into has-any flags by the main job.
POSITIVE_FLAG_INPUTS = ["pri_overdue_accounts", "sec_accounts", "sec_active_accounts",
                        "sec_overdue_accounts", "delinquent_accounts_6m", "inquiries",
                        "pri_balance", "pri_disbursed", "pri_sanctioned", "pri_instalment",
                        "sec_balance", "sec_disbursed", "sec_sanctioned", "sec_instalment"]

# Bureau amounts given a safe log.
LOG_AMOUNTS = ["pri_sanctioned", "pri_disbursed", "pri_balance", "sec_sanctioned", "sec_disbursed",
               "sec_balance"]

# Identity document flags.
ID_FLAGS = ["mobile_flag", "aadhar_flag", "pan_flag", "voter_id_flag", "driving_flag", "passport_flag"]

# Primary and secondary account amounts that are added together.
ACCOUNT_AMOUNTS = {"total_balance": ("pri_balance", "sec_balance"),
                   "total_sanctioned": ("pri_sanctioned", "sec_sanctioned"),
                   "total_disbursed": ("pri_disbursed", "sec_disbursed"),
                   "total_instalment": ("pri_instalment", "sec_instalment")}

# Utilisation ratios: name -> (numerator, divisor); 0 when the divisor is 0.
GUARDED_RATIOS = {"pri_disbursed_by_sanctioned": ("pri_disbursed", "pri_sanctioned"),
                  "pri_balance_by_disbursed": ("pri_balance", "pri_disbursed"),
                  "pri_balance_by_sanctioned": ("pri_balance", "pri_sanctioned"),
                  "sec_disbursed_by_sanctioned": ("sec_disbursed", "sec_sanctioned"),
                  "sec_balance_by_disbursed": ("sec_balance", "sec_disbursed")}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, divisor) -> Column:
    """Double ratio, NULL when the divisor is 0 or an input is NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(divisor).cast("double"))


def guarded_ratio(numerator, divisor) -> Column:
    """Ratio that is 0 when the divisor is 0; NULL when an input is NULL."""
    n, d = _col(numerator), _col(divisor)
    return (F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
            .when(d == 0, F.lit(0.0))
            .otherwise(n.cast("double") / d.cast("double")))


def financed_percent(amount, cost) -> Column:
    """Amount as a percentage of cost, half-even to 2 decimals."""
    return F.bround(ratio(amount, cost) * 100.0, 2)


def safe_log(x) -> Column:
    """Natural log, 0 when the value is not positive, NULL stays NULL."""
    x = _col(x)
    return F.when(x > 0, F.ln(x.cast("double"))).when(x.isNotNull(), F.lit(0.0))


def positive_flag(x) -> Column:
    return (_col(x) > 0).cast("int")


def zero_flag(x) -> Column:
    return (_col(x) == 0).cast("int")


def negative_flag(x) -> Column:
    return (_col(x) < 0).cast("int")


def flag_total(flags=ID_FLAGS) -> Column:
    total = None
    for f in flags:
        total = _col(f) if total is None else total + _col(f)
    return total.cast("int")
