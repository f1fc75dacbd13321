"""Tests for the command-line interface."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rotaledger import cli
from rotaledger.jobs import get_all_jobs
from rotaledger.ledger.statement import TicketFilters
from rotaledger.plans.outstanding.scenarios import FeeScenario
from rotaledger.plans.position import holders_as_of
from rotaledger.plans.shop.permissions import Permissions
from tests.compare import assert_same_rows


def test_list_command_prints_all_jobs(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}(" in stdout for name in get_all_jobs())


@pytest.mark.parametrize(
    ("job", "assignment", "value"),
    [
        ("area_collection_report", "date_to=2024-03-31", "2024-03-31"),
        ("area_collection_report", "gross=true", True),
        ("area_collection_report", "area_ids=[1, 2]", [1, 2]),
        ("area_outstanding_report", "prized_rate=0.3", Decimal("0.3")),
        ("arrears_contagion_score", "own_weight=0.3", 0.3),
        ("ticket_statement_report", 'filters={"fcno": 4}', TicketFilters(fcno=4)),
        ("late_fee_scenarios", 'scenarios=[{"mode": "Y"}]', [FeeScenario("Y")]),
        (
            "permission_audit",
            'rights={"temp": {"access": ["a"]}}',
            {"temp": Permissions(["a"])},
        ),
    ],
)
def test_parameters_are_parsed_to_declared_types(job, assignment, value):
    assert cli.parse_parameters(get_all_jobs()[job], [assignment]) == {
        assignment.split("=")[0]: value
    }


@pytest.mark.parametrize("assignment", ["colour=red", "gross", "gross=False"])
def test_run_command_exits_on_invalid_parameter(assignment):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "area_collection_report", "--tables", "unused", "--set", assignment]
        )


def test_run_command_writes_result(spark, tangle_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "holders")
    options = [
        "--tables",
        tangle_folder,
        "--set",
        "as_of=2024-01-31",
        "--output",
        output_path,
    ]
    cli.main(["run", "holders_as_of", *options])
    assert_same_rows(
        holders_as_of(spark, tangle_folder, as_of="2024-01-31"),
        pq.read_table(output_path),
    )
