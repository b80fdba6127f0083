"""Metrics reported alongside a job's result, such as rejected row counts or accuracy."""

from __future__ import annotations

import json

from swayline.folders import Folder


def write_report(work_dir: Folder, **metrics: object) -> None:
    """Print the metrics and save them as the next numbered JSON file in ``<work_dir>/reports``."""
    reports_dir = work_dir / "reports"
    file_name = f"{len(reports_dir.names()):06d}.json"
    report_json = json.dumps(metrics)
    reports_dir.write_note(file_name, report_json)
    print(f"{reports_dir / file_name}: {report_json}")


def read_latest_report(work_dir: Folder) -> dict[str, object]:
    """Return the metrics of the latest run in a working folder."""
    reports_dir = work_dir / "reports"
    return json.loads(reports_dir.read_note(reports_dir.names()[-1]))
