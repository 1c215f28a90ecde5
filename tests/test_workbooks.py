"""Workbook decoding round trip: a small .xlsx written here (made-up contents) read back as a grid."""

import io
import os
import zipfile

from shelfscope.sources import sheets
from shelfscope.sources.workbooks import _parsed_rows, _sheet_rows, read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _row(r, cells):
    out = []
    for col, (kind, value) in cells.items():
        if kind == "s":
            out.append(f'<c r="{col}{r}" t="s"><v>{value}</v></c>')
        elif kind == "inline":
            out.append(f'<c r="{col}{r}" t="inlineStr"><is><t>{value}</t></is></c>')
        else:
            out.append(f'<c r="{col}{r}"><v>{value}</v></c>')
    return f'<row r="{r}">{"".join(out)}</row>'


def write_workbook(path):
    strings = ["Open orders", "Location", "Product Label (SKU)", "OO Cases", "B/T Open Order Cases", "Total",
               "12345-ABC"]
    rows = [
        _row(2, {"A": ("s", 0)}),
        _row(3, {"A": ("inline", "Run 2024-09-03")}),
        _row(4, {"A": ("s", 1), "B": ("s", 2), "C": ("s", 3), "D": ("s", 4)}),
        _row(5, {"A": ("s", 5), "C": ("n", 7), "D": ("n", 2)}),
        _row(6, {"A": ("n", 10), "B": ("s", 6), "C": ("n", 7)}),
        _row(8, {"A": ("n", 20), "B": ("s", 6), "D": ("n", 2.5)}),
    ]
    sheet = f'<worksheet {NS}><sheetData>{"".join(rows)}</sheetData></worksheet>'
    shared = f'<sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    workbook = f'<workbook {NS} {RNS}><sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet)


def test_workbook_to_typed_orders(spark, scratch):
    folder = os.path.join(scratch, "extracts", "2024-09-03")
    os.makedirs(folder)
    write_workbook(os.path.join(folder, "open_orders_000001.xlsx"))
    grid = read_workbooks(spark, os.path.join(scratch, "extracts"))
    cells = {r.row_no: list(r.cells) for r in grid.collect()}
    assert cells[4] == ["Location", "Product Label (SKU)", "OO Cases", "B/T Open Order Cases"]
    assert cells[5] == ["Total", None, "7", "2"]
    loaded = {(r.row_no, r.location, r.product_label_sku, r.oo_cases, r.b_t_open_order_cases, str(r.snapshot_date))
              for r in sheets.load_open_order_sheets(grid).collect()}
    assert loaded == {(6, "10", "12345-ABC", 7.0, None, "2024-09-03"), (8, "20", "12345-ABC", None, 2.5, "2024-09-03")}


def test_ingest_writes_typed_tables_and_quarantine(spark, scratch):
    folder = os.path.join(scratch, "extracts", "2024-09-03")
    os.makedirs(folder)
    write_workbook(os.path.join(folder, "open_orders_000001.xlsx"))
    out = os.path.join(scratch, "typed")
    sheets.ingest_all(read_workbooks(spark, os.path.join(scratch, "extracts")), out)
    orders = spark.read.parquet(os.path.join(out, "open_orders"))
    assert orders.count() == 2 and {"snapshot_date", "source_file"} <= set(orders.columns)


def test_quick_reading_equals_the_xml_parser():
    # made-up sheets: the usual form, and forms that only the parser understands
    usual = ('<row><c t="inlineStr"><is><t xml:space="preserve"> a &amp;lt; b_x000B_ </t></is></c><c/><c><v>1.50</v></c></row>'
             '<row r="7" spans="1:4"><c r="B7" s="3" t="s"><v>1</v></c><c r="AA7" t="b"><v>1</v></c><c r="AB7" t="str"><v>&quot;x&gt;</v></c></row>')
    shared = ["none", "R&amp;D"]
    for rows in (usual, usual * 2000, "", '<row r="2"/>', usual + '<row spans="1:2" r="9"><c t="n" r="C9"><f>1+1</f><v>2</v></c></row>',
                 usual + "<row><c><v>&#65;</v></c></row>", "<row>\r\n<c><v><![CDATA[5]]></v></c>\r\n</row>"):
        for sheet in (f"<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>",
                      f'<?xml version="1.0" encoding="UTF-8"?>\r\n<worksheet {NS}><cols><col min="1"/></cols><sheetData>{rows}</sheetData><pageMargins/></worksheet>'):
            expected = list(_parsed_rows(io.BytesIO(sheet.encode()), shared))
            assert list(_sheet_rows(io.BytesIO(sheet.encode()), shared)) == expected
