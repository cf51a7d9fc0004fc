"""Column expressions on web addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRACKING = r"^(utm_[a-z]+|gclid|fbclid|ref)="


def host(url: Column) -> Column:
    """Lower-case host without user, port or ending dot; null if there is none."""
    found = F.lower(F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def path(url: Column) -> Column:
    """Path from its first slash on, without query and fragment; ``/`` if there is none."""
    found = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    return F.when(found == "", F.lit("/")).otherwise(found)


def canonical(url: Column) -> Column:
    """One form for addresses that name the same page.

    Scheme, port, fragment, tracking parameters and a closing slash are dropped, and the other
    parameters are sorted.  A text that is no web address stays as it is, trimmed.
    """
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(TRACKING)))
    asked = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit(""))
    return F.when(host(url).isNull(), F.trim(url)).otherwise(F.concat(host(url), F.regexp_replace(path(url), "/+$", ""), asked))
