"""The xlsx decoder on a hand-built workbook covering each cell form."""

from __future__ import annotations

import io
import zipfile

from patchscope.sources.workbooks import decode_workbook

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def book(sheet_xml: str, date1904: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">'
                   f'<workbookPr date1904="{1 if date1904 else 0}"/>'
                   f'<sheets><sheet name="Dados" sheetId="1" r:id="rId1"/><sheet name="Outra" sheetId="2" r:id="rId2"/>'
                   f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                   f'<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
                   f'<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml" Type="ws"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Host</t></si>'
                   f'<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>skip</t></rPh></si><si><t>a_x000D_b</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts count="1">'
                   f'<numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
                   f'<cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="20"/><xf numFmtId="164"/>'
                   f'</cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   f'<row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


SHEET = (f'<worksheet xmlns="{MAIN}"><sheetData>'
         '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
         '<row r="3"><c r="A3" s="1"><v>45717</v></c><c r="B3" s="2"><v>0.9166666666666666</v></c>'
         '<c r="C3" s="3"><v>45717.5</v></c><c r="D3" t="b"><v>0</v></c><c r="E3" t="e"><v>#N/A</v></c>'
         '<c r="F3" t="str"><f>A1</f><v>Host</v></c><c r="G3"><v>19.3</v></c><c r="H3"><v>12</v></c>'
         '<c r="I3" t="s"><v>2</v></c></row>'
         '</sheetData></worksheet>')


def test_every_cell_form():
    rows = list(decode_workbook("w.xlsx", book(SHEET), {"Dados"}))
    assert [r[:3] for r in rows] == [("w.xlsx", "Dados", 1), ("w.xlsx", "Dados", 3)]
    assert rows[0][3] == ["Host", None, "rich text", None, None, None, None, None, None]
    assert rows[1][3] == ["2025-03-01 00:00:00", "22:00:00", "2025-03-01 12:00:00", "FALSE", "#N/A", "Host",
                          "19.3", "12", "a\rb"]
    assert rows[1][4] == ["d", "t", "d", "b", "e", "s", "n", "n", "s"]


def test_1904_dates_and_sheet_selection():
    rows = list(decode_workbook("w.xlsx", book(SHEET, date1904=True)))
    assert rows[1][3][0] == "2029-03-02 00:00:00"
    assert {r[1] for r in rows} == {"Dados", "Outra"}
