"""Random tables with a high rate of edge cases: ties, duplicates, boundary values and skewed keys.

All content, including the deliberately corrupted bodies and formulas, is synthetic test data.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.tables import QUOTA_TEXT, at, chunk, download, entry, run, search

IDS = [*map(str, range(1, 60)), "007", "07", "0", "000", "9" * 25, "1" + "0" * 25]
INVALID_IDS = ["-3", "1.5", "x9", "٣", "7,", "+8"]
ANIONS = ["O-2", "O-2", "S-2", "F-1", "o-2", "O−2", "𝐎-2", "～"]
FORMULAS = [
    *["Ca Zr O3"] * 8,
    *[
        "Ca Ti O3",
        "Sr2 Ti2 O6",
        "Sr Ti S3",
        "Ca O",
        "Ti O2",
        "O",
        "Na O",
        "Ca3 [P O4]2",
        "Ca2 Zr O4",
    ],
    *[
        "(Ca0.5 Sr.5) Ti O3",
        "Ca0.9 O",
        "Xe0.5 He",
        " K2 ((U O2) (S O4)2)\v",
        "Ca Sr Ti Zr O5 S",
        "D2 O",
    ],
    *[
        "",
        " ",
        "NA",
        "NaN",
        "Ba (Ti O3",
        "(Fe]",
        "2 Fe",
        "Fe ()",
        "Fe1.2.3",
        "Ti0",
        "Fe₂ O₃",
        "a, b \\",
    ],
]
HEADERS = [
    *[["CollectionCode", "StructuredFormula", ""]] * 5,
    ["StructuredFormula", "SpaceGroup", "CollectionCode", "CellVolume", "Temperature"],
    ['"CollectionCode"', "Density", "StructuredFormula", "StructuredFormula"],
    ["CollectionCode", "CellVolume"],
    ["collectioncode", "structuredformula"],
]
RESPONSE_BODIES = [
    *["<r><idnums>%s</idnums></r>"] * 8,
    '<s:r xmlns:s="urn:x"><s:idnums n="a>b">\n%s\t</s:idnums ></s:r>',
    "<idnums_total>4</idnums_total><a><idnums>%s</idnums></a><idnums>58</idnums><broken",
    '<r><idnums n="0" /><idnums>%s</idnums></r>',
    "<r><idnums>%s",
    "<IDNUMS>%s</IDNUMS>",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate random table rows as keyword arguments for ``write_input_tables``."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        day = choice([-31, -1, 0, 0, 0, 1, 29, 30, 31, 62])
        return at(days=day, minutes=choice([0, 0, 10, 20, 60])) + timedelta(
            microseconds=choice([-1, 0, 0, 0, 1])
        )

    def random_id():
        return choice(["7", choice(IDS), choice(IDS)])

    def random_response():
        status = choice([200] * 12 + [None, 403, 500, 204])
        return {
            "run_id": choice([1, rng.randint(1, 32), rng.randint(1, 32)]),
            "received_at": random_timestamp(),
            "status": status,
        }

    def random_field(name):
        if "ode" in name:
            return choice(
                [str(rng.randint(1, 70))] * 6
                + ["", "+5", "-5", "1.0", " 4", '"6"', "9" * 20]
            )
        if "ormula" in name:
            return choice(["%s"] * 5 + ['"%s"', '"%s ""x"""']) % choice(FORMULAS)
        return choice(["1.50", "-2", ".5", "1e3", "P 21/c", "", '""'])

    def random_chunk():
        ids = [choice([random_id()] * 9 + [" 7"]) for _ in range(rng.randint(1, 12))]
        header = choice(HEADERS)
        rows = [
            map(random_field, header[: choice([9] * 9 + [1])])
            for _ in range(len(ids) + choice([0] * 6 + [-1, 1]))
        ]
        body = choice(["\n", "\n", "\r\n", "\n\n"]).join(
            "\t".join(line) for line in [header, *rows, []]
        )
        return chunk(
            {}, ids=ids, body=choice([body] * 15 + [None, ""]), **random_response()
        )

    def random_search():
        id_list = " ".join(
            choice([random_id()] * 7 + [choice(INVALID_IDS)])
            for _ in range(choice([0, 1, 4, 12]))
        )
        return search(
            body=choice([choice(RESPONSE_BODIES) % id_list] * 15 + [None]),
            content_type=choice(
                ["application/xml; charset=UTF-8"] * 12 + ["text/xml", None]
            ),
            anion=choice(ANIONS),
            num_elements=choice([3, 4]),
            **random_response(),
        )

    def random_download():
        entry_id = choice([random_id()] * 12 + [choice(INVALID_IDS)])
        kinds = (
            ["image", "xy"]
            if entry_id.endswith(("2", "4", "6"))
            else ["cif", "image", "xy"]
        )
        row = download(entry_id, choice(kinds), **random_response())
        if row["status"] == 403 or rng.random() < 0.15:
            return row | {
                "status": 403,
                "body": choice([QUOTA_TEXT] * 3 + [QUOTA_TEXT.upper(), None]),
            }
        return row | choice(
            [
                {},
                {},
                {"body": None, "content": None},
                {"body": "é\r\n", "content": b"\x00"},
            ]
        )

    def random_run(run_id):
        overrides = [
            "{}",
            "{bad",
            '{"xmax": 1.50, "color": "TRUE", "xmax": 9e1}',
            '{"xzero": 1, "Z": null}',
            '{"width": null}',
        ]
        return run(
            run_id,
            account=choice(["a", "b", None]),
            started_at=random_timestamp(),
            anions=choice([["O-2"], ["O-2"], [choice(ANIONS), choice(ANIONS)]]),
            element_counts=choice([[3], [3], [4, 3, 4], [-1, 2]]),
            base_folder=choice(["", "/data", "/data/", "/試料 *"]),
            test_mode=run_id > 1 and rng.random() < 0.3,
            test_ids=choice(
                [None, [], ["7", "7", "007", "", " 7", "8\n", random_id()]]
            ),
            want_image=rng.random() < 0.7,
            want_xy=rng.random() < 0.7,
            image_overrides=choice(overrides),
            xy_overrides=choice(overrides),
        )

    def random_entry(entry_id):
        species = [
            choice([*ANIONS, "O-2", "Ca+2", "Zr+4", "Ti+4", "O-2.5", "2+", None])
            for _ in range(rng.randint(0, 6))
        ]
        return entry(entry_id, choice([*FORMULAS, None, 'O"\r\n'])) | {
            "species": choice([species] * 9 + [None]),
            "n_elements": choice([3, 3, 4, 2, None]),
            "collection_name": choice(
                ["EXPERIMENTAL_INORGANIC"] * 7 + ["THEORETICAL", None]
            ),
            "collection_code": choice([rng.randint(1, 70)] * 7 + [None]),
        }

    def with_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), len(rows) + len(rows) // 4
        )

    return {
        "entries": [random_entry(entry_id) for entry_id in IDS if rng.random() < 0.9],
        "ledger": [
            *rng.choices(IDS[7:], k=10),
            "007",
            "007",
            "",
            " \t",
            "7 ",
            "8.cif",
            "# note",
        ],
        "runs": [random_run(run_id) for run_id in range(1, 30)],
        "searches": with_duplicates([random_search() for _ in range(160)]),
        "chunks": with_duplicates([random_chunk() for _ in range(70)]),
        "downloads": with_duplicates([random_download() for _ in range(300)]),
    }
