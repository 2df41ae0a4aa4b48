"""Credit-bureau description recodes.

Both recodes match the description text exactly: a variant in case or
spacing is not one of the known descriptions.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 20 bureau risk descriptions a lender export can carry, in grade order.
LOW_RISK = ["A-Very Low Risk", "B-Very Low Risk", "C-Very Low Risk", "D-Very Low Risk",
            "E-Low Risk", "F-Low Risk", "G-Low Risk"]
MEDIUM_RISK = ["H-Medium Risk", "I-Medium Risk"]
HIGH_RISK = ["J-High Risk", "K-High Risk", "L-Very High Risk", "M-Very High Risk"]
NO_HISTORY = ["No Bureau History Available"]
NOT_SCORED = ["Not Scored: More than 50 active Accounts found",
              "Not Scored: No Activity seen on the customer (Inactive)",
              "Not Scored: No Updates available in last 36 months",
              "Not Scored: Not Enough Info available on the customer",
              "Not Scored: Only a Guarantor",
              "Not Scored: Sufficient History Not Available"]

# Five-way band of the main job; unknown descriptions have no band.
BAND_OF = {**{d: "Low" for d in LOW_RISK}, **{d: "Med" for d in MEDIUM_RISK},
           **{d: "High" for d in HIGH_RISK}, **{d: "NoData" for d in NO_HISTORY},
           **{d: "Other" for d in NOT_SCORED}}

# Band order used for ordinal coding.
BAND_LEVELS = ["NoData", "Low", "Med", "High", "Other"]

# Risk level of the compact job; everything unknown is "Not Scored".
LEVEL_OF = {**{d: "Low Risk" for d in LOW_RISK}, **{d: "Medium Risk" for d in MEDIUM_RISK},
            **{d: "High Risk" for d in HIGH_RISK}, **{d: "History Not available" for d in NO_HISTORY}}
LEVEL_OTHER = "Not Scored"


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def risk_band(description) -> Column:
    """Low / Med / High / NoData / Other, or NULL for text that is not a known description."""
    d = F.col(description) if isinstance(description, str) else description
    return F.try_element_at(_literal_map(BAND_OF), d)


def risk_level(description) -> Column:
    """Low / Medium / High Risk, History Not available, else Not Scored; never NULL."""
    d = F.col(description) if isinstance(description, str) else description
    return F.coalesce(F.try_element_at(_literal_map(LEVEL_OF), d), F.lit(LEVEL_OTHER))
