"""Workbook reading: hand-written .xlsx files with shared strings, numbers, gaps and parts."""

import os
import tempfile
import zipfile

from cordillera.sources.workbook import MAIN_NS, read_workbooks

PARTS = {
    "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
    "xl/workbook.xml": ('<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                        '<sheet name="Notas" sheetId="1" r:id="rId1"/><sheet name="Datos" sheetId="2" r:id="rId2"/>'
                        '</sheets></workbook>'),
    "xl/_rels/workbook.xml.rels": (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>'),
    "xl/sharedStrings.xml": ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                             '<si><t>Año</t></si><si><t>Valor</t></si><si><r><t>Guaya</t></r><r><t>s</t></r></si></sst>'),
    "xl/worksheets/sheet1.xml": ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                                 '<sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>nota</t></is></c></row></sheetData></worksheet>'),
    "xl/worksheets/sheet2.xml": ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                                 '<sheetData><row r="1"><c r="A1"><v>0</v></c></row>'
                                 '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="C3" t="s"><v>1</v></c></row>'
                                 '<row r="4"><c r="A4"><v>2024</v></c><c r="B4" t="s"><v>2</v></c><c r="C4"><v>1.5</v></c></row>'
                                 '</sheetData></worksheet>'),
}


def test_read_named_sheet_with_header(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    with zipfile.ZipFile(os.path.join(folder, "libro.xlsx"), "w") as z:
        for name, text in PARTS.items():
            z.writestr(name, text)
    rows = read_workbooks(spark, folder, sheet="Datos").orderBy("row_no").collect()
    assert [(r.row_no, r.cells) for r in rows] == [(0, ["0"]), (2, ["Año", None, "Valor"]), (3, ["2024", "Guayas", "1.5"])]
    with_header = read_workbooks(spark, folder, sheet="Datos", header_row=2).collect()
    assert [(r.header, r.cells) for r in with_header] == [(["Año", None, "Valor"], ["2024", "Guayas", "1.5"])]
    first = read_workbooks(spark, folder).collect()
    assert [(r.sheet, r.cells) for r in first] == [("Notas", ["nota"])]


def test_parts_of_a_workbook_share_its_header(spark):
    """A workbook in two files of two rows each, beside one with its header in the first row."""
    folder = tempfile.mkdtemp(prefix="books-")
    row = '<row r="{0}"><c r="A{0}" t="inlineStr"><is><t>{1}</t></is></c></row>'
    for name, cells in {"ventas.part-0": {1: "Ventas", 2: "Año"}, "ventas.part-1": {3: "2023", 4: "2024"}, "corto": {1: "a", 2: "b"}}.items():
        sheet = "".join(row.format(*c) for c in cells.items())
        with zipfile.ZipFile(os.path.join(folder, f"{name}.xlsx"), "w") as z:
            for part in ("[Content_Types].xml", "xl/workbook.xml"):
                z.writestr(part, PARTS[part])
            z.writestr("xl/worksheets/sheet3.xml", f'<worksheet xmlns="{MAIN_NS[1:-1]}"><sheetData>{sheet}</sheetData></worksheet>')
            z.writestr("xl/_rels/workbook.xml.rels", PARTS["xl/_rels/workbook.xml.rels"].replace("sheet1.xml", "sheet3.xml"))
    rows = read_workbooks(spark, folder, header_row={"ventas.xlsx": 1}).orderBy("source_file", "row_no").collect()
    assert [(r.source_file, r.row_no, r.header, r.cells) for r in rows] == [
        ("corto.xlsx", 1, ["a"], ["b"]), ("ventas.xlsx", 2, ["Año"], ["2023"]), ("ventas.xlsx", 3, ["Año"], ["2024"])]
    late = read_workbooks(spark, folder, header_row={"ventas.xlsx": 2, "corto.xlsx": 0}).filter("source_file = 'ventas.xlsx'").collect()
    assert [(r.row_no, r.header, r.cells) for r in late] == [(3, ["2023"], ["2024"])]
