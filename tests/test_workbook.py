"""Excel uploads, from small workbooks written for the test as spreadsheet programs write them."""

import zipfile

import pytest

from stockpareto.plans.catalog import CatalogFileError
from stockpareto.sources.catalog_file import catalog_store, read_upload, take_uploads

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
SHARED = ["  Código ", "Catálogo", "00123", " Café  ", "NA", "a_x005F_x0041_b&amp;_x000D_", ""]
ROWS = """<row r="1"><c r="B1" t="s"><v>0</v></c><c r="D1" t="s"><v>1</v></c><c r="E1" t="s"><v>1</v></c></row>
<row r="2"><c r="B2" t="s"><v>2</v></c><c r="D2" t="s"><v>3</v></c><c r="E2"><v>7</v></c></row>
<row r="3"><c r="B3"><v>1.23456789012345E+14</v></c><c r="D3" t="s"><v>4</v></c></row>
<row r="5"><c r="B5"><v>0.10000000000000001</v></c><c r="D5" t="s"><v>7</v></c></row>
<row r="6"><c r="B6" t="str"><v>x1</v></c><c r="D6" t="inlineStr"><is><t>in</t></is></c></row>
<row r="7"><c r="B7" t="s"><v>6</v></c><c r="D7" t="s"><v>3</v></c></row>
<row r="8"><c r="B8" t="e"><v>#N/A</v></c><c r="D8" t="s"><v>3</v></c></row>
<row r="9"><c r="B9"><v>42</v></c><c r="D9" t="s"><v>5</v></c></row>"""


def _book(path, rows=ROWS):
    shared = "".join(f'<si><t xml:space="preserve">{t}</t></si>' for t in SHARED)
    runs = "<si><r><t>ri</t></r><r><rPr/><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {NS} {REL}><sheets><sheet name="2nd file" r:id="b"/><sheet name="x" r:id="a"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                      '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f"<sst {NS}>{shared}{runs}</sst>")
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData/></worksheet>")
        book.writestr("xl/worksheets/sheet2.xml", f"<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>")
    return str(path)


def test_cells_come_as_the_sheet_shows_them(spark, tmp_path):
    rows = {(r.code, r.catalog) for r in read_upload(spark, _book(tmp_path / "a.xlsx")).collect()}
    assert rows == {("00123", " Café  "), ("123456789012345", "NA"), ("0.1", "rich"), ("x1", "in"), (None, " Café  "),
                    ("42", "a_x0041_b&\r")}


def test_bad_uploads_are_rejected_and_change_nothing(spark, tmp_path):
    good = _book(tmp_path / "good.xlsx")
    whole = open(good, "rb").read()
    bad = [tmp_path / name for name in ("cut.xlsx", "text.xlsx", "old.xls", "notes.txt", "empty.xlsx", "other.xlsx", "broken.xlsx")]
    for path, content in zip(bad, (whole[:-100], b"no archive", whole, b"catalog,code\na,b\n")):
        path.write_bytes(content)
    _book(bad[4], "")
    _book(bad[5], '<row><c t="str"><v>Clave</v></c><c t="str"><v>Catalogo</v></c></row>')
    _book(bad[6], ROWS + "<row>")
    root = f"{tmp_path}/store"
    rejected = take_uploads(spark, [good, *map(str, bad), f"{tmp_path}/absent.xlsx"], root)
    assert set(rejected) == {*map(str, bad), f"{tmp_path}/absent.xlsx"} and all(rejected.values())
    assert catalog_store(spark, root).read().count() == 5
    with pytest.raises(CatalogFileError, match="save it as .xlsx"):
        read_upload(spark, str(bad[2]))
