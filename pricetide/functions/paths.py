"""Helpers for the percent-encoded file URIs reported by Spark and the Delta transaction log."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


def percent_decode(text: Column | str) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, this keeps `+` as a literal plus."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def relative_path(uri: Column | str, root: str) -> Column:
    """Return the URI's decoded path relative to `root`, or its absolute path if it is outside `root`.

    `root` must be an absolute path without a scheme or host.
    """
    scheme_and_host = r"[A-Za-z][\w+.-]*:(?://[^/]*)?(?=/)"
    return regexp_replace(
        percent_decode(uri),
        rf"\A(?:{scheme_and_host})?(?:{re.escape(root.rstrip('/'))}/)?",
        "",
    )
