"""End-to-end tests for the CLI."""

import json
import re
from datetime import date, timedelta
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hiremarts import catalog, history, models, reports
from hiremarts.cli import LIVE_TABLES, main
from hiremarts.marts import NPS
from tests.tables import ONE_TENANT, OPENING, write_tables


@pytest.fixture
def places(warehouse, tmp_path) -> list[str]:
    return [
        "--source",
        write_tables(tmp_path / "source", ONE_TENANT),
        "--target",
        str(warehouse.root),
    ]


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog.jobs()
    )


def test_docs_list_all_jobs_and_live_tables():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    jobs = [
        name
        for name, job in catalog.jobs().items()
        if not job.__module__.endswith("tracing")
    ]
    assert sorted(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == sorted(
        [*jobs, *LIVE_TABLES]
    )


@pytest.mark.parametrize(
    "tenant, status, code", [("acme", "Success", 0), ("a;b", "Failed", 1)]
)
def test_refresh_prints_job_status_and_sets_exit_code(
    places, capsys, tenant, status, code
):
    assert main(["refresh", "nps", "--tenant", tenant, *places]) == code
    assert json.loads(capsys.readouterr().out)["jobStatus"] == status


def test_refresh_all_then_report_and_purge(places, warehouse, tmp_path, capsys):
    main(["refresh-all", *places])
    assert [
        json.loads(line)["row_count"] for line in capsys.readouterr().out.splitlines()
    ] == [2, 1, 1, 1]
    output = tmp_path / "report"
    options = [
        "--marts",
        str(warehouse.root),
        "--set",
        "days=7",
        "--output",
        str(output),
    ]
    main(["run", "nps_rolling_by_unit", *places[:2], *options])
    assert pq.read_table(output)["score"].to_pylist() == [100.0]

    confidential_source = write_tables(
        tmp_path / "later", {"opening": [OPENING | {"confidential": True}]}
    )
    main(["purge", "--tenant", "acme", "--source", confidential_source, *places[2:]])
    assert json.loads(capsys.readouterr().out) == {
        "nps": 2,
        "qualified_apls": 1,
        "rejected_apls": 1,
    }


def test_stream_processes_available_data(places, warehouse, tmp_path):
    write_tables(
        tmp_path / "feeds" / "evaluation", {"evaluation": ONE_TENANT["evaluation"]}
    )
    main(["stream", "nps", "--feeds", str(tmp_path / "feeds"), *places])
    assert NPS.table(warehouse, "live").read().count() == 2


def test_missing_argument_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["stream", "nps", "--feeds", "feeds", "--target", "target"])
    assert "needs --source" in capsys.readouterr().err


def test_infers_parameter_types_from_defaults():
    assert catalog.parse_parameters(
        models.predict_qualification, ["cutoff=2025-06-01"]
    ) == {"cutoff": date(2025, 6, 1)}
    assert catalog.parse_parameters(reports.rejection_audit_sample, ["share=1/10"]) == {
        "share": Fraction(1, 10)
    }
    params = catalog.parse_parameters(
        history.reapplications_after_rejection, ["cooling_off=90"]
    )
    assert params == {"cooling_off": timedelta(90)}
    with pytest.raises(ValueError, match="cutoff"):
        catalog.parse_parameters(models.predict_qualification, ["until=2025-06-01"])
