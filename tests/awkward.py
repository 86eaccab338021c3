"""Edge-case rows for the input tables. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from dwellmark.sources.schemas import PRICED_SALE_FIELDS, TABLES
from tests.support import read_input_rows, make_sale, write_input

FIRST_EDGE_CASE_ID = 10**12

EDGE_CASE_SALES = [
    {"region": ""},
    {"region": " \t"},
    {"region": "서울특별시\u00a0서초구\u2003가상1가\u0085"},
    {"region": "서울특별시 NULL 가상동", "name": "NULL"},
    {"region": "서울특별시 \U0001f3e0구 가상리", "name": "\U0001f3e0"},
    {"region": "서울특별시 ～구 가상로", "name": "～"},
    {"name": None, "road": None, "lot": None, "floor": None, "built_year": None},
    {"name": "", "road": "", "lot": " ", "lat": 37.5},
    {
        "name": ' "따옴표", 쉼표 ',
        "legacy_intro": "두\n줄\r\n세 줄\r",
        "phone": "0012",
        "filed_on": "",
    },
    {"name": "역\\슬래시\\", "legacy_intro": '\\"#', "road": "\u3000", "lot": "1-1"},
    {"name": unicodedata.normalize("NFD", "아크로"), "builder": "gS건설"},
    {"name": "삼성", "builder": "아크로", "homepage": "a@b.com", "permit": "y"},
    {"contract_ym": 202302, "contract_day": 29, "homepage": "ab.kr", "permit": "Y"},
    {"contract_ym": 202002, "contract_day": 29, "built_year": 2030},
    {"contract_ym": 202013, "contract_day": 0},
    {"contract_ym": 202000, "contract_day": -1},
    {"contract_ym": 200601},
    {"contract_ym": 202401},
    {"area": 0.0, "target": 0, "households": 0.0, "parking": 5.0},
    {"area": -0.0, "target": -5, "floor": -1, "name": "지하단지"},
    {"area": 200.0, "lot_main": 7.0, "management_type": ""},
    {"area": 200.0001, "cancelled_on": 20200120.0},
    {"lon": 0.0, "lat": 0.0},
    {"lon": -180.0, "lat": -90.0},
    {"lon": 37.5, "lat": 127.0},
    {"lon": 127.0, "lat": None},
    {"lon": 129.07, "lat": 35.18, "name": "먼단지"},
    *[{"road": f"시험로 {number}"} for number in range(1, 8)],
]


def make_success_reply(x: object = "127.01", y: object = "37.51") -> tuple[int, str]:
    """Return the HTTP status and body of a successful geocoder reply with one candidate."""
    return 200, json.dumps({"documents": [{"x": x, "y": y}]})


EMPTY = (200, '{"documents": []}')
NETWORK = (None, None)
QUOTA = (429, "{}")
SERVER_ERROR = (500, "<html>")

EDGE_CASE_REPLIES = {
    "서울특별시 강남구 가상동 시험로 1": [NETWORK] * 4
    + [QUOTA] * 9
    + [make_success_reply(), make_success_reply("1", "1")],
    "서울특별시 강남구 가상동 시험로 2": [NETWORK, QUOTA] * 5 + [make_success_reply()],
    "서울특별시 강남구 시험로 2": [make_success_reply(127.02, 37.52)],
    "서울특별시 강남구 가상동 시험로 3": [SERVER_ERROR, make_success_reply()],
    "서울특별시 강남구 시험로 3": [NETWORK, QUOTA],
    "서울특별시 강남구 가상동 시험로 4": [make_success_reply("NaN", "37.5")],
    "서울특별시 강남구 시험로 4": [(200, make_success_reply()[1][:-1])],
    "서울특별시 강남구 가상동 시험로 5": [(200, make_success_reply()[1] + " trailing")],
    "서울특별시 강남구 시험로 5": [
        (200, '{"documents": [{"x": "127.05", "y": "37.55"}, 7]}')
    ],
    "서울특별시 강남구 가상동 시험로 6": [(200, f"[{make_success_reply()[1]}]")],
    "서울특별시 강남구 시험로 6": [
        (200, '{"documents": [null]}'),
        (200, ""),
        (200, None),
    ],
    "": [EMPTY],
}


def make_reply_rows(
    replies_by_address: dict[str, list[tuple[int | None, str | None]]],
) -> list[dict[str, Any]]:
    """Build ``geocoder_replies`` rows with timestamps in the listed order and reply ids in reverse order."""
    flat_replies = [
        (address, *reply)
        for address, replies in replies_by_address.items()
        for reply in replies
    ]
    return [
        {
            "reply_id": FIRST_EDGE_CASE_ID - index,
            "address": address,
            "replied_at": datetime(2024, 2, 5, 23, 30) + timedelta(minutes=index),
            "http_status": status,
            "body": body,
        }
        for index, (address, status, body) in enumerate(flat_replies)
    ]


def make_deal_csv_line(**fields: str) -> str:
    """Build a training CSV line from the given raw field values, leaving all other fields empty."""
    return ",".join(fields.get(name, "") for name in PRICED_SALE_FIELDS)


EDGE_CASE_FILES = {
    "train_odd 1.csv": [
        '\ufeff"k-첫째",' + ",".join(f"열{index}" for index in range(51)),
        make_deal_csv_line(
            region='"쉼표, ""따옴표"""',
            lot='a"b\\',
            name=" ",
            phone="007",
            area="-1.5",
            floor='"3"',
            road='""',
        ),
        make_deal_csv_line(),
        make_deal_csv_line(name='"열린 따옴표'),
        make_deal_csv_line(floor="3.0"),
        make_deal_csv_line(area="NaN"),
        make_deal_csv_line(area=" "),
        make_deal_csv_line(floor="3000000000"),
        make_deal_csv_line() + ",",
        "",
    ],
    "test_header_only.csv": ["가" * 6000],
}

EDGE_CASE_RECORDS = [
    {"C1_NM": "주택담보대출", "ITM_NM": "", "PRD_DE": "202312", "DT": "9.99"},
    {"C1_NM": "주택담보대출", "PRD_DE": "202401", "DT": "1.25"},
    {"C1_NM": "주택담보대출", "PRD_DE": "202305", "DT": "NaN"},
    {"C1_NM": "주택담보대출 ", "PRD_DE": "202306", "DT": "1"},
    {"C1_NM": "주택담보대출", "PRD_DE": "202307\n", "DT": "1"},
    None,
    7,
    {"C1_NM": "", "ITM_NM": "", "PRD_DE": "2024", "DT": "5"},
    {"C1_NM": ' "가상,구" ', "ITM_NM": "총인구수", "PRD_DE": "2024", "DT": "1.5"},
]


def write_edge_case_inputs(sample_dir: str, data_dir: Path) -> str:
    """Copy the sample tables into ``data_dir``, adding the edge-case rows as a second part file of each table."""
    sales = [
        make_sale(FIRST_EDGE_CASE_ID + 7 * index, **fields)
        for index, fields in enumerate(EDGE_CASE_SALES)
    ]
    lines = [(name, text) for name, texts in EDGE_CASE_FILES.items() for text in texts]
    distant_stop = {"lon": 180.0, "lat": 90.0}
    edge_case_rows = {
        "deals_train": [make_sale(-1, floor=None), *sales],
        "deals_test": sales,
        "submission_template": [
            {"row_id": row["row_id"], "target": 0} for row in sales
        ],
        "geocoder_replies": make_reply_rows(EDGE_CASE_REPLIES),
        "deal_file_lines": [
            {
                "line_id": FIRST_EDGE_CASE_ID + index,
                "file_name": name,
                "line_text": text,
            }
            for index, (name, text) in enumerate(lines)
        ],
        "stat_payloads": [
            {
                "payload_id": FIRST_EDGE_CASE_ID + n,
                "feed": feed,
                "fetched_at": datetime(2025, 1, 1),
                "payload": payload,
            }
            for n, (feed, payload) in enumerate(
                dict.fromkeys(
                    ["rates", "population"], json.dumps(EDGE_CASE_RECORDS)
                ).items()
            )
        ],
        "subway_stations": [distant_stop, distant_stop, {}],
    }
    for name in TABLES:
        write_input(data_dir, name, read_input_rows(sample_dir, name))
        write_input(data_dir, name, edge_case_rows.get(name, []), part=1)
    return str(data_dir)
