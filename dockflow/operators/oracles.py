"""DuckDB SQL that states what some jobs return, one ``<job>.sql`` file each.

The statements read the project's tables as views named after them and are
written the literal way (dense grids, brute-force windows), so they check the
Spark jobs' shortcuts.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Jobs whose result must equal another job's: incremental and streaming
# maintenance end where the batch job over all rows ends.
SAME_AS = {
    "hourly_rentals_refresh": "hourly_rentals",
    "stream_hourly_rentals": "hourly_rentals",
    "stream_hourly_availability": "hourly_availability",
    "stream_ingest_pages": "ingest_pages",
}


def oracle_queries() -> dict[str, str]:
    sql = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
    sql.update({job: sql[same] for job, same in SAME_AS.items()})
    return sql
