"""Social channel tag of a campaign name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'ig' as a word: no ASCII letter or digit directly before or after it.
_IG_WORD = r"(^|[^a-z0-9])ig([^a-z0-9]|$)"


def ad_channel(campaign_name: Column) -> Column:
    """'instagram' when the name mentions instagram or the word 'ig'; else 'facebook'."""
    low = F.lower(campaign_name)
    # Few names hold the two letters at all; only those are worth the pattern.
    is_ig = low.contains("instagram") | (low.contains("ig") & low.rlike(_IG_WORD))
    return F.when(F.coalesce(is_ig, F.lit(False)), F.lit("instagram")).otherwise(F.lit("facebook"))
