"""Track which of a warehouse's marts are up to date."""

from collections.abc import Collection

from freightmart.sources.folder import TableFolder

MARTS_BY_STAGE = {
    "normalise": ("shipments",),
    "unify": ("movements", "lane_monthly", "carrier_monthly", "kpi_monthly"),
    "anomalies": ("anomalies",),
    "data_quality": ("reconciliation", "dq_flags", "assumptions"),
}


def current_stages(folder: TableFolder) -> set[str]:
    """Return the stages whose tables are complete and up to date, except for the files in ``stale_files``."""
    return set(folder.note("current_stages").read_text().split())


def record_current_stages(folder: TableFolder, stages: Collection[str]) -> None:
    folder.note("current_stages").write_text(" ".join(sorted(stages)))


def mark_rebuild_required(folder: TableFolder) -> None:
    """Mark the marts as needing a full rebuild rather than a refresh. Call before a change that affects every file."""
    record_current_stages(folder, ())


def get_stale_marts(folder: TableFolder) -> set[str]:
    """Return the marts that lag behind the raw tables or lookups; empty if the folder has no freshness metadata."""
    if not folder.note("current_stages").exists():
        return set()
    has_stale_files = (
        folder.exists("stale_files") and not folder.read("stale_files").isEmpty()
    )
    fresh_stages = set() if has_stale_files else current_stages(folder)
    return {
        name
        for stage, names in MARTS_BY_STAGE.items()
        if stage not in fresh_stages
        for name in names
    }
