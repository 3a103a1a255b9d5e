"""Excel workbooks: write/read round trips and reading files written by third-party tools."""

import math
import zipfile

import pytest

from tabloom.plans.materialize import create_small_df
from tabloom.sources.workbooks import read_workbooks, write_workbooks
from tests.support import to_sorted_tuples

TEXTS = [
    'a "b" & <c>',
    "two\r\nlines\n",
    "007",
    "1e5",
    "é😀\x00\x0b",
    "_x0041_",
    "_x0041\x01",
    "\xa0x",
]
# XML parts of a synthetic workbook. Its first sheet is stored in the second sheet file.
THIRD_PARTY_WORKBOOK_PARTS = {
    "_rels/.rels": '<R><r Id="1" Type="x/officeDocument" Target="/xl/book.xml"/></R>',
    "xl/_rels/book.xml.rels": (
        '<R><r Id="a" Type="x/worksheet" Target="sheets/1.xml"/>'
        '<r Id="b" Type="x/worksheet" Target="sheets/2.xml"/>'
        '<r Id="c" Type="x/sharedStrings" Target="../xl/strings.xml"/></R>'
    ),
    "xl/book.xml": '<w xmlns:r="r"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></w>',
    "xl/strings.xml": "<sst><si><t>Name </t></si><si><r><t>Ri</t></r><r><t>ch</t></r></si></sst>",
    "xl/sheets/2.xml": (
        '<w><sheetData><row/><row><c r="B2" t="s"><v>0</v></c>'
        '<c r="AA2" t="inlineStr"><is><t>N</t></is></c><c t="str"><v>flag</v></c></row>'
        '<row><c r="B3" t="s"><v>1</v></c><c r="AA3"><f>1+2</f><v>3.0</v></c>'
        '<c t="b"><v>1</v></c></row>'
        '<row><c r="B4" t="e"><v>#N/A</v></c><c r="AA4"><v>1E+2</v></c></row>'
        '<row><c r="B5" s="1"/></row><row><c r="AA6"><v>2.5</v></c></row></sheetData></w>'
    ),
}


@pytest.mark.parametrize("shared_text", [True, False])
def test_round_trip_preserves_values(spark, tmp_path, shared_text):
    rows = [(2**62 + n, text, n / 3 * 1e-200) for n, text in enumerate(TEXTS * 150)]
    edge_case_rows = [(-1, " \t", math.inf), (-2, None, None), (-3, "\t padded ", 0.0)]
    schema = "id bigint, text string, x double"
    folder = str(tmp_path / "books")
    df = create_small_df(spark, rows + edge_case_rows, schema).selectExpr(
        "string(id)", "text", "x"
    )
    write_workbooks(df.coalesce(1), folder, shared_text)
    workbook_paths = list((tmp_path / "books").glob("*.xlsx"))
    assert len(workbook_paths) == 2 and not any(
        zipfile.ZipFile(path).testzip() for path in workbook_paths
    )
    normalized_rows = [(-3, "padded", 0.0), (-2, None, None), (-1, None, None)]
    assert (
        to_sorted_tuples(read_workbooks(spark, folder, schema))
        == normalized_rows + rows
    )


def test_reads_third_party_workbook_via_relationships_and_cell_references(
    spark, tmp_path
):
    with zipfile.ZipFile(tmp_path / "foreign.xlsx", "w") as archive:
        for name, xml in THIRD_PARTY_WORKBOOK_PARTS.items():
            archive.writestr(name, xml)
    (tmp_path / "~$foreign.xlsx").write_text("a lock file")
    result_df = read_workbooks(spark, str(tmp_path), "n int, name string, flag boolean")
    assert to_sorted_tuples(result_df) == [
        (None, None, None),
        (3, "Rich", True),
        (100, None, None),
    ]
    with pytest.raises(Exception, match="can't read .*foreign.xlsx.*absent"):
        read_workbooks(spark, str(tmp_path), "absent int").collect()
