"""Tests for parsing CIF structure files and XY exports. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from crystalyard.plans import contents
from crystalyard.sources.workspace import Workspace
from tests.compare import rows
from tests.tables import download, write_input_tables

STRUCTURE_CIF = """# _cell_length_a 99
data_1\r
 _CHEMICAL_formula_structural\t'Fe4 O6' \r
_space_group_name_H-M_alt "R -3 c"
_cell_length_ab 1
_cell_length_a 2.0(3)
_cell_length_a 7
_cell_length_b +3
_cell_length_c 5
_cell_angle_alpha 90
_cell_angle_beta 90
_cell_angle_gamma 30
loop_
_atom_type_symbol
Fe
LOOP_
_atom_site_fract_x
_atom_site_label

0 Fe1
# a remark
0.5 O1
loop_
_atom_site_label
Other
"""


def test_cif_parsing_uses_first_tag_occurrence_and_first_atom_site_loop(
    spark, inbox, workspace
):
    malformed_cif = "_chemical_formula_structural ?\n_space_group_name_H-M_alt 'P 1\"\n_cell_length_a .5\n_cell_length_b\n4\n"
    bodies = {
        "1": STRUCTURE_CIF,
        "2": malformed_cif + "_atom_site_label\nFe1",
        "3": "<html>Sorry</html>",
        "4": None,
    }
    input_dir = write_input_tables(
        inbox,
        downloads=[download(entry_id, body=body) for entry_id, body in bodies.items()],
    )
    assert rows(contents.structure_table(spark, input_dir, workspace=workspace)) == [
        ("1", "Fe2O3", "R -3 c", 2, 3, 5, 90, 90, 30, pytest.approx(15), 2),
        ("2", None, "'P 1\"", *[None] * 7, 0),
        ("3", *[None] * 9, 0),
        ("4", *[None] * 9, 0),
    ]
    output = Workspace(spark, workspace)
    assert rows(output.snapshots("structures").load("id string")) == list(zip("1234"))
    assert rows(output.snapshots("reports/incomplete_cells").load("id string")) == list(
        zip("234")
    )


def test_peaks_are_local_maxima_including_plateaus(spark, inbox, workspace):
    lines = ["x y", "0 9", "1 1", " 2 , 4\r", "2.5 7 7", "3\t4", "4,2", "4 8"]
    lines += ["5 -3", "6 -1", "7 -2", "1e1 50", "8 4", "9 0", "10 9"]
    bodies = {"1": "\n".join(lines), "2": "1 1\n2 5\n3 5", "3": "<html>Sorry</html>"}
    input_dir = write_input_tables(
        inbox,
        downloads=[
            download(entry_id, "xy", body=body) for entry_id, body in bodies.items()
        ],
    )
    expected = [("1", 1, 4, 8, 100), ("1", 2, 2, 4, 50), ("1", 3, 8, 4, 50)]
    assert (
        rows(contents.powder_peaks(spark, input_dir, workspace=workspace)) == expected
    )
    output = Workspace(spark, workspace)
    assert output.snapshots("powder_peaks").load("id string").count() == 3
    assert rows(output.snapshots("reports/empty_patterns").load("id string")) == [
        ("3",)
    ]
