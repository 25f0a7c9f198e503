"""A small snapshot of edge cases. All data, including the malformed files, is synthetic."""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    HEADER,
    make_fact_row,
    timestamp_at_hour,
    make_html_report,
    rule,
    state,
    table,
)
from wattledger import schemas

# The data ends in the middle of a month, ten days into a financial year, and spans a leap day.
START, END = date(2022, 3, 20), date(2025, 4, 10)
DAYS = [START + timedelta(offset) for offset in range((END - START).days + 1)]
NAME_WITH_QUOTES = 'Côte "d\'Or", Upper'


def states() -> list[dict]:
    large_grid = [
        state(n, region_code=("NR", "SR")[n % 2], is_ut=n % 3 == 0)
        for n in range(1, 19)
    ]
    small_grid = [state(n, grid_code="H", is_ut=True) for n in (21, 22, 23, 24)]
    single_state_grids = [
        state(30, NAME_WITH_QUOTES, grid_code="I", is_ut=None),
        state(31, "No Facts", grid_code="J"),
    ]
    return (
        large_grid
        + small_grid
        + single_state_grids
        + [state(32, "Brief", grid_code="K")]
    )


def facts() -> list[dict]:
    rng, records = random.Random(7), []
    for day_index, day in enumerate(DAYS):
        demand_factor = (1 + day_index / 9000) * (0.9 if day.weekday() == 6 else 1)
        for state_row in states() + [state(98), state(99, grid_code="no states")]:
            state_id = state_row["state_id"]
            grid = state_row["grid_code"]
            energy = round(
                (60 + 9 * state_id) * demand_factor * rng.uniform(0.97, 1.03), 1
            )
            peak = round(energy * 52 * rng.uniform(0.9, 1.1))
            if state_id == 2:
                energy = records[-1]["energy_met_mu"]
                peak = records[-1]["peak_demand_mw"]
            energy, peak = {3: (None, None), 4: (0, 0), 5: (0.1, 700.1)}.get(
                state_id, (energy, peak)
            )
            if (state_id > 8 and rng.random() < 0.02) or (
                day_index % 97 == 40 and state_id not in (4, 6)
            ):
                energy = None
            is_missing = {
                7: day_index < 500,
                8: 400 <= day_index < 430,
                21: day_index > len(DAYS) - 12,
                30: (day.year, day.month) == (2022, 6) or day.weekday() > 4,
                31: True,
                32: not 100 <= day_index < 109,
            }
            if not is_missing.get(state_id):
                shortage = rng.choice([None, -0.5, 1.5] + [0] * (state_id % 9))
                records.append(
                    make_fact_row(
                        state_id, day, energy, peak, energy_shortage_mu=shortage
                    )
                    | {
                        "peak_met_mw": peak
                        and peak - rng.choice([0, 0, day_index % 50])
                    }
                    | {
                        "grid_code": (
                            "H" if state_id == 18 and day_index % 200 == 0 else grid
                        )
                    }
                    | {
                        "loaded_at": rng.choice(
                            [timestamp_at_hour(day_index)] * 30
                            + [timestamp_at_hour(9999), None]
                        )
                    }
                )
    return records


def weather() -> list[dict]:
    rng, records = random.Random(8), []
    for day_index, day in enumerate(DAYS[300:700]):
        for state_id in (1, 3, 5, 9, 10, 11, 12, 97):
            mean = round(24 + 9 * math.sin(day_index / 58) + rng.uniform(-2, 2), 1)
            mean = {10: 26, 11: (10, 35)[day_index % 2], 12: mean - 20}.get(
                state_id, mean
            )
            tmean = None if day_index % 41 == 0 else round(mean, 1)
            if (day_index + state_id) % 150 > 1:
                records.append(
                    {
                        "state_id": state_id,
                        "report_date": day,
                        "tmean_c": tmean,
                        "tmax_c": 40,
                    }
                )
    out_of_range_days = START - timedelta(9), END + timedelta(9), END + timedelta(20)
    records += [{"state_id": 9, "report_date": day} for day in out_of_range_days]
    return records


def roster() -> list[dict]:
    existing = [
        row | {"roster_no": 50 - row["state_id"], "is_ut": False}
        for row in states()[1:]
    ]
    return existing + [
        state(70, "New B", grid_code="H"),
        state(3, "New A", grid_code="L"),
    ]


def rules() -> list[dict]:
    return [
        rule("Two", "history_alias", "S2"),
        rule("S3", "history_alias", "S4"),
        rule("Three", "history_alias", "S3"),
        rule("A&B", "report_alias", "S5"),
        rule("Mill", "non_state", "Mill"),
        rule("Étang", "non_state", "Étang"),
        rule("Mill", "history_alias", "S6"),
        rule("S1", "map_label", "Shared"),
        rule("S2", "map_label", "Shared"),
    ]


def history() -> list[dict]:
    rng = random.Random(9)
    base_names = [
        "S2",
        "Two",
        "\tTwo ",
        "S3",
        "Three",
        NAME_WITH_QUOTES,
        "New A",
        " Mill",
        "Étang",
        "",
        " ",
        None,
    ]
    unknown_names = ["s2", "nan", "line\nbreak", "back\\slash", "#hash", '""']
    days = ["2024-04-01", " 2024-04-02 ", "2024-03-31", "2025-04-15", "2024-02-29"] * 2
    days += ["2023-02-29", "2024-4-1", "2024-04-01T00", "", None]
    numbers = ["1", "2.5", " +3. ", ".5", "-1e2", "1.23456"]
    numbers += ["1,250", "NaN", "1e20", "٣", "1d", "", None]
    measures = (
        "max_demand_met",
        "shortage_during_peak",
        "energy_met",
        "energy_shortage",
    )
    lines = [
        {"line_no": line_no, "feed": feed, "date_text": rng.choice(days)}
        | {"state_text": rng.choice(names)}
        | {measure: rng.choice(numbers) for measure in measures}
        for line_no, (feed, names) in enumerate(
            [("E", base_names + unknown_names), ("F", base_names)] * 120
        )
    ]
    rng.shuffle(lines)
    return lines + [{"line_no": 999, "feed": "only rejects"}]


def report_files() -> list[dict]:
    basic_rows = [
        ["S2", 100, 0, "1,000", 5],
        ["A&amp;B", 5, "-", 10],
        ["nr", 1],
        ["Total", 100],
    ]
    duplicate_rows = [["S2", 1], ["S2", ""], ["india", 2], ["Total", 1]]
    rows_with_blanks = [["S7", 3], ["NaN", 1], [], [""]]
    merged_cells_html = (
        "<!-- <table><tr><td>State</td></tr></table> -->"
        "<TABLE><TR><TH colspan=3>States</TH></TR><tr></tr>"
        "<tr><td title='a>b'>Region</td><td> STATE&nbsp;</td>"
        "<td>Shortage</td><td>Met <b>energy</b></td></tr>"
        '<tr><td ROWSPAN="2">NR</td><td>S7</td><td>1</td><td rowspan=3>8</td></tr>'
        "<tr><td>New\n  A</td></tr><tr><td colspan='2'>ALL India</td></tr></TABLE>"
    ).encode() + make_html_report(["S9", 1])
    file_name = "{:02}.04.25_NLDC_PSP{}".format
    files = {
        ("A", "a/" + file_name(15, ".xls")): make_html_report(*basic_rows),
        ("A", "a/z/" + file_name(15, ".xls")): make_html_report(*duplicate_rows),
        ("A", "a/" + file_name(15, ".pdf")): b"%PDF",
        ("A", "/a//../" + file_name(16, ".xls")): merged_cells_html,
        ("A", "_a/%2F:*/copy of " + file_name(16, " (2).xls")): make_html_report(
            *rows_with_blanks
        ),
        ("A", file_name(17, ".xls")): make_html_report(
            ["S2", "x"], ["Total", 10]
        ).replace(b"S2", b"S\xff2"),
        ("A", "a/" + file_name(18, ".XLS")): make_html_report(*basic_rows),
        ("A", "a/01.04.24_NLDC_PSP_rev.xls"): make_html_report(
            ["S2", 7], ["Total", ""], ["Total", 1]
        ),
        ("B b/", "b/" + file_name(15, ".pdf")): make_html_report(
            ["New B", 2], ["Total", 0]
        ),
        ("B b/", "b/" + file_name(16, ".xls")): b"",
        ("B b/", "b/" + file_name(17, ".xls")): make_html_report(
            ["S2", 1], header=["States", *HEADER[1:]]
        ),
        ("B b/", "b/" + file_name(31, ".xls")): make_html_report(*basic_rows),
        ("B b/", "b/" + file_name(18, "/no date.xls")): make_html_report(*basic_rows),
        **{
            ("C", "c/" + file_name(day, ".xls")): make_html_report()
            for day in (15, 16, 19)
        },
        ("C", "c/" + file_name(20, ".xls")): make_html_report(["S9"], header=["state"]),
        ("C", "c/" + file_name(21, ".xls")): b"<table></table>",
    }
    return [
        {
            "path": path,
            "feed": feed,
            "landed_at": timestamp_at_hour(-(file_no // 2)),
            "content": content,
        }
        for file_no, ((feed, path), content) in enumerate(files.items(), 1)
    ]


def staged_rows() -> list[dict]:
    rng = random.Random(10)
    days = [
        START,
        date(2023, 1, 5),
        END,
        END + timedelta(1),
        date(2025, 3, 25),
        date(2025, 4, 2),
    ]
    feeds = {
        "A": ["S2", "S3", NAME_WITH_QUOTES, "New A"],
        "B": ["S2", "S1"],
        "C": ["S21", "New B"],
    }
    records = [
        {
            "stage_no": stage_no,
            "feed": feed,
            "staged_at": timestamp_at_hour(rng.randrange(9000)),
        }
        | {"report_date": rng.choice(days), "state_name": rng.choice(feeds[feed])}
        | {measure: rng.choice([None, 0, 1.5, 20]) for measure in schemas.MEASURES}
        for stage_no, feed in enumerate(list(feeds) * 25)
    ]
    early_fields = {"staged_at": timestamp_at_hour(0), "report_date": START}
    early_records = [early_fields | {"stage_no": 90, "feed": "C", "state_name": "s21 "}]
    early_records.append(
        early_fields | {"stage_no": 91, "feed": "D", "state_name": "S9"}
    )
    return records + records[::7] + early_records


def cities() -> list[dict]:
    city_rows = [
        ("a", "A", 1, "S1"),
        ("a2", "A", 1, "S1"),
        ("b", "B", 9, "S9"),
        ("c", "B", 10, "S11"),
    ]
    city_rows += [("d", "C", 97, "Nowhere"), ("e", "C", 31, "No Facts")]
    fields = "city", "feed", "state_id", "state_name"
    return [dict(zip(fields, city), lat=1.5, lon=-2.5) for city in city_rows]


def make_weather_response(days: list, values: list, **overrides) -> str:
    daily = {f"temperature_2m_{stat}": values for stat in ("max", "min", "mean")}
    return json.dumps({"other": [1, {}], "daily": {"time": days, **daily, **overrides}})


def responses() -> list[dict]:
    days = ["2023-03-01", "2023-03-02", "2023-03-01", "2025-01-01"]
    valid = make_weather_response(days, [1.5, 2, -3e0, 4.123456])
    bodies = [
        valid,
        f" {make_weather_response(days, [None, '7', 8, {'c': 1}])}\n",
        make_weather_response(days[:2], [True, [1]]),
        make_weather_response([], []),
        make_weather_response(days, [1]),
        make_weather_response(days, [1] * 4, temperature_2m_min=None),
        make_weather_response(days, [1] * 4, temperature_2m_min=5),
        make_weather_response([], [], time=""),
        *(
            make_weather_response([bad_date], [1])
            for bad_date in ("2022-02-30", "2022-3-1", None, 20220301)
        ),
        *(valid[:-1], valid + "x", valid + valid, f"{valid},{valid}", f"[{valid}]"),
        valid.replace('"', "'"),
        valid + ',"end"] junk',
        *('{"daily": 3}', "{}", "null", "", None),
    ]
    cases = [("a", 200, body) for body in bodies]
    cases += [
        ("a2", 200, make_weather_response(days[3:], [9])),
        ("a", 500, valid),
        ("a", None, None),
    ]
    cases += [(city, 200, valid) for city in ("b", "d", "A")]
    records = [
        dict(
            response_id=n,
            city=city,
            fetched_at=timestamp_at_hour(-n),
            http_status=status,
            body=body,
        )
        for n, (city, status, body) in enumerate(cases)
    ]
    return records + records[::5]


def runs() -> list[dict]:
    rng = random.Random(11)
    records = [
        {
            "run_id": 3 * n,
            "feed": rng.choice("AACD"),
            "run_at": timestamp_at_hour(rng.randrange(99)),
        }
        | {
            "target_date": END - timedelta(n),
            "rows_loaded": rng.choice([0, 0, 0, 4, -1, None]),
        }
        | {"download_status": rng.choice(["downloaded", "skipped", "failed", "FAILED"])}
        for n in range(90)
    ]
    return records + records[::4]
