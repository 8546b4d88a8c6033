"""Tests for pattern parameters, using Python's JSON parser as the reference. The malformed JSON is synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from crystalyard.functions.pattern_settings import IMAGE_DEFAULTS, XY_DEFAULTS
from crystalyard.plans import worklists
from tests.compare import rows
from tests.tables import write_input_tables, run, search

BOOLEAN_SETTINGS = ("dispersion", "color", "intonly", "indices", "standardized")
OVERRIDES = [
    "{}",
    '{"width": 640, "height": 480, "xmax": 75}',
    ' {"lambda_val":0.710,"color":true,"xmin":-1E+2,"xstep":-0}\n',
    r'{"plot": "a \"1\" é\\", "indices": "TRUE", "radiation": "", "width": 1}',
    '{"width": 1, "width": 2, "xmax": 5, "xmax": null}',
    '{"xzero": 0.2}',
    '{"lambda": 0.71, "Width": null, "é": 1}',
]
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "[1]",
    '"x"',
    "{'width': 1}",
    '{"width": NaN}',
    '{"width": 01}',
    '{"width": 1,}',
    "{1: 2}",
]
JSON_WITH_TRAILING_DATA = [
    '{"width": 1} x',
    '{"width": 1}]',
    '{"width": 1}, {}',
    '{"width": 1}, 0]',
    '{"width": 1}{}',
]


def expected_settings(kind: str, text: str) -> dict[str, str]:
    try:
        overrides = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        overrides = {}
    overrides = overrides if isinstance(overrides, dict) else {}
    settings = dict(IMAGE_DEFAULTS if kind == "image" else XY_DEFAULTS)
    if kind == "image" and (unknown_keys := overrides.keys() - settings):
        return {"error": min(unknown_keys)}
    for key in overrides.keys() & settings:
        if overrides[key] is not None:
            settings[key] = (
                str(overrides[key]).lower()
                if key in BOOLEAN_SETTINGS or isinstance(overrides[key], bool)
                else overrides[key]
            )
    settings["lambda"] = settings.pop("lambda_val")
    return settings


def test_override_parsing_matches_strict_json_parser(spark, inbox):
    rng = random.Random(3)
    texts = OVERRIDES + INVALID_JSON_OBJECTS + JSON_WITH_TRAILING_DATA
    for text in rng.choices(OVERRIDES, k=2000):
        pos = rng.randrange(len(text))
        texts.append(
            text[:pos]
            + rng.choice([*"{}[]\"',:\\ \t0e.-", ""])
            + text[pos + rng.randint(0, 1) :]
        )
    runs = [
        run(
            run_id,
            want_image=True,
            want_xy=True,
            image_overrides=text,
            xy_overrides=text,
        )
        for run_id, text in enumerate(texts)
    ]

    actual = defaultdict(dict)
    for run_id, kind, param, setting in rows(
        worklists.pattern_params(spark, write_input_tables(inbox, runs=runs))
    ):
        actual[kind, texts[run_id]][param] = setting
    assert actual == {
        (kind, text): expected_settings(kind, text)
        for text in texts
        for kind in ("image", "xy")
    }


def test_nested_keys_do_not_override_top_level_settings(spark, inbox):
    nested_run = run(
        1, want_xy=True, xy_overrides='{"note": {"width": 1}, "plot": [1], "height": 2}'
    )
    settings = dict(
        rows(
            worklists.pattern_params(
                spark, write_input_tables(inbox, runs=[nested_run])
            ).select("param", "setting")
        )
    )
    assert (settings["width"], settings["height"], len(settings)) == ("300", "2", 18)


def test_unknown_override_key_drops_image_requests_but_not_xy_exports(spark, inbox):
    unknown_key_run = run(
        1,
        want_image=True,
        want_xy=True,
        image_overrides='{"size": 1}',
        xy_overrides='{"size": 1}',
    )
    ((_, entry_id, kind, params, path),) = rows(
        worklists.pattern_requests(
            spark,
            write_input_tables(inbox, runs=[unknown_key_run], searches=[search("007")]),
        )
    )
    assert (entry_id, kind, path) == (
        "007",
        "xy",
        "/data/O-2_elements_3/xy_exports/7_xy_export.csv",
    )
    assert params == (
        "color=false&dispersion=false&height=300&indices=false&intonly=false&lambda=1.5418"
        "&plot=THETA2&radiation=XRAY&standardized=true&uparam=0.05&vparam=-0.06&width=300"
        "&wparam=0.07&xmax=60&xmin=0.1&xstep=0.1&xzero=0.0&zzzparam=0.55"
    )
