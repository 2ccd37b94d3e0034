"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<query>.sql`` file continues the shared ``WITH`` list of
``facts_common.sql`` (plus ``geo_common.sql`` for queries that follow providers
to regions) with its own definitions and final ``SELECT``. The statements are
written independently of the Spark plans and serve as their test oracle over
the same tables registered as views (``waitlist_rows``, ``waitlist_files``,
``geo_lookup``).
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# Queries whose SQL needs the geography definitions.
GEO_QUERIES = {
    "region_breach_rate",
    "eda_region_comparison",
    "region_monthly_trend",
    "unmapped_patient_share",
    "region_dimension",
    "region_lookup_refresh",
    "icb_region_map",
    "dashboard_cube",
    "monthly_release",
}

# Queries built on the model panel (geography and model definitions).
MODEL_QUERIES = {
    "provider_month_panel",
    "feature_prior_rate",
    "feature_expanding_mean",
    "feature_log_volume",
    "label_high_risk",
    "model_dataset",
    "temporal_split",
    "region_one_hot",
    "standardize_features",
}

# Queries whose result is the stored fact table.
STORED_FACTS = {"incremental_load", "load_restart_after_stop", "streaming_extract_ingest", "unpivot_to_fact", "fact_append"}

# Queries whose statement is another query's.
SAME_AS = {"icb_region_map": "region_lookup_refresh"}


@cache
def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = {p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_common")} - {"stored_facts"}
    return sorted(names | STORED_FACTS | set(SAME_AS))


def reference_sql(name: str) -> str:
    """The complete reference statement for query ``name``."""
    body = _read("stored_facts" if name in STORED_FACTS else SAME_AS.get(name, name))
    prefix = _read("facts_common")
    if name in GEO_QUERIES or name in MODEL_QUERIES:
        prefix += _read("geo_common")
    if name in MODEL_QUERIES:
        prefix += _read("model_common")
    if not body.lstrip().startswith(","):
        body = "\n" + body
    return prefix + body
