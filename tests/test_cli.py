"""End-to-end CLI tests from raw files to analysis output, using the built-in configuration."""

from tests.awkward import make_weather_response
from tests.support import day, make_html_report, rows, staged
from wattledger.cli import main
from wattledger.india import India

# The names are real, but the figures are synthetic.
HISTORY_CSV = """Date,State,Max Demand Met,Shortage During Peak,Energy Met,Max OD,Energy Shortage
2025-05-31,HP,1500,0,30,1,0
2025-05-31,Himachal Pradesh,1500,10,,1,0
2025-05-31,DVC,3000,0,60,1,0
2025-05-31,ER Odisha,4000,,80,1,0.5
"""


def test_ingests_raw_files_and_runs_analysis(workspace, tmp_path, capsys):
    files = {
        "history.csv": HISTORY_CSV.encode(),
        "raw/2025/01.06.25_NLDC_PSP.xls": make_html_report(
            ["Orissa", 90, 0.1, 4200, 10], ["NR", 1]
        ),
        "raw/2025/02.06.25_NLDC_PSP.xls": make_html_report(["* provisional"]),
        "weather/Bhubaneswar/june.json": make_weather_response(
            ["2025-06-01"], [31.5]
        ).encode(),
        "tidy.csv": b"state,report_date,"
        b"energy_met_mu,energy_shortage_mu,peak_demand_mw,peak_met_mw\n"
        b"Goa,2025-06-01,1,,,\nGoa,2025-06-01,10,,,\n",
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)

    def run_cli(*args):
        return main(["--workspace", workspace.root, *map(str, args)])

    assert run_cli("backfill", tmp_path / "history.csv") == 0
    assert run_cli("daily", tmp_path / "raw", "--date", "2025-06-01") == 0
    assert run_cli("daily", tmp_path / "raw", "--date", "2025-06-02") == 1
    assert run_cli("load-weather", tmp_path / "weather") == 0
    assert run_cli("load", "--csv", tmp_path / "tidy.csv") == 0
    capsys.readouterr()
    run_cli(
        "sql",
        "SELECT state_name, energy_met_mu, peak_demand_mw, tmean_c FROM v_dashboard_daily",
    )
    run_cli("query", "state_ranking")
    run_cli("missing-reports", tmp_path / "raw", "2025-06-02", "2025-06-03")
    output = capsys.readouterr().out.replace(" ", "")
    assert "|Odisha|90.0|4210.0|31.5|" in output
    assert "|HimachalPradesh|NULL|1510.0|NULL|" in output
    assert "|IN|2|Odisha|170.0|94.44|\n|IN|3|Goa|10.0|5.56|" in output
    assert (
        "|default|2025-06-03|1|2025-2026/June%202025/03.06.25_NLDC_PSP.xls|" in output
    )
    assert "02.06.25" not in output


def test_audits_and_cards_run_on_populated_workspace(workspace, tmp_path, capsys):
    def run_and_capture(*args) -> str:
        assert (
            main(["--workspace", workspace.root, "--rows", "99", *map(str, args)]) == 0
        )
        return capsys.readouterr().out.replace(" ", "")

    (tmp_path / "history.csv").write_text(HISTORY_CSV)
    run_and_capture("backfill", tmp_path / "history.csv")
    assert "|JammuandKashmirandLadakh|IN|JammuandKashmir|" in run_and_capture(
        "query", "map_display_name"
    )
    assert "|staged_rows|primary_key|2|0|" in run_and_capture(
        "query", "check_constraints"
    )
    assert "|2025-05-31|2025-05-31|1|" in run_and_capture(
        "query", "missing_weather_requests"
    )
    assert "Lucknow" not in run_and_capture("query", "verify_state_ids")
    assert "|missing_weather_requests|Lucknow|NULL|1.0|" in run_and_capture("audit")
    assert "|8|" in run_and_capture(
        "sql", "SELECT count(*) FROM missing_weather_requests"
    )
    card_output = run_and_capture(
        "cards", "2025-05-01", "2025-05-31", "--region", "NR", "--by", "state_name"
    )
    assert (
        "|IN|HimachalPradesh|NULL|NULL|1510.0|" in card_output
        and "Odisha" not in card_output
    )


def test_built_in_configuration_is_consistent(spark):
    config = India(spark)
    roster = dict(rows(config.roster, "state_name", "roster_no"))
    aliases = config.rules.filter("rule_kind LIKE '%alias'")
    assert (len(roster), config.roster.filter("is_ut").count()) == (34, 6)
    assert {name for (name,) in rows(aliases, "target_name")} <= roster.keys()
    assert set(rows(config.cities, "state_name", "state_id")) <= roster.items()
