"""Report text renderings applied to whole tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.functions.formatting import (
    compat_amount,
    day_month_year,
    expire_review,
    figure_time,
    placeholder_time,
    truncated_amount,
)


AMOUNT_COLUMNS = ("salesrevenues", "totalassets")


def render_amounts(df: DataFrame, cols: tuple[str, ...] = AMOUNT_COLUMNS, mode: str = "truncate") -> DataFrame:
    """Add ``<col>_text`` for each amount column: ``truncate`` to two decimals, or ``compat``
    (the text older reports printed, see ``compat_amount``)."""
    renderers = {"truncate": truncated_amount, "compat": compat_amount}
    if mode not in renderers:
        raise ValueError(f"mode must be one of {sorted(renderers)}")
    return df.withColumns({f"{c}_text": renderers[mode](c) for c in cols})


def format_amounts(statements: DataFrame) -> DataFrame:
    """Figures truncated toward zero to two decimals, as text."""
    return render_amounts(statements).select("pkid_", "versionid_", "salesrevenues_text", "totalassets_text")


def format_amounts_compat(statements: DataFrame) -> DataFrame:
    """Figures as older reports printed them: declared-scale text minus its last character."""
    return render_amounts(statements, mode="compat").select(
        "pkid_", "versionid_", "salesrevenues_text", "totalassets_text"
    )


def format_approval_times(scenario: DataFrame) -> DataFrame:
    """Approval times in the style of figure rows, placeholder rows and other rows."""
    return scenario.filter(F.col("approveddate").isNotNull()).select(
        "approveid", "approveddate",
        figure_time("approveddate").alias("figure_style"),
        placeholder_time("approveddate").alias("placeholder_style"),
        day_month_year("approveddate").alias("other_style"),
    )


def expire_review_dates(scenario: DataFrame, today: dt.date) -> DataFrame:
    """Next-review dates as report text for ``today``."""
    return scenario.select("approveid", "nextreviewdate", expire_review("nextreviewdate", today).alias("review"))
