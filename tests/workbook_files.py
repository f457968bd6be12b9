"""Builds small .xlsx files for tests: shared and inline strings, date styles,
absent cells, a second sheet, shuffled columns and the 1904 date system."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _serial(value: datetime, epoch: datetime) -> float:
    delta = value - epoch
    return delta.days + delta.seconds / 86400.0


def build_xlsx(rows: list[dict], columns: list[str], data_sheet: str = "Hoja1",
               summary_first: bool = False, date1904: bool = False,
               date_columns: tuple[str, ...] = ()) -> bytes:
    """An .xlsx archive whose ``data_sheet`` holds ``rows`` under a header of ``columns``.

    Strings alternate between shared and inline storage; None leaves the cell
    out; datetimes become serial numbers with a date-time style; names in
    ``date_columns`` holding numbers get a date style too.
    """
    epoch = EPOCH_1904 if date1904 else EPOCH_1900
    shared: list[str] = []
    index: dict[str, int] = {}

    def shared_ref(text: str) -> int:
        if text not in index:
            index[text] = len(shared)
            shared.append(text)
        return index[text]

    toggle = 0
    lines = []
    header = "".join(f'<c r="{_col(i)}1" t="s"><v>{shared_ref(name)}</v></c>'
                     for i, name in enumerate(columns))
    lines.append(f'<row r="1">{header}</row>')
    for n, row in enumerate(rows, start=2):
        cells = []
        for i, name in enumerate(columns):
            value = row.get(name)
            ref = f"{_col(i)}{n}"
            if value is None:
                continue
            if isinstance(value, datetime):
                cells.append(f'<c r="{ref}" s="1"><v>{_serial(value, epoch)!r}</v></c>')
            elif isinstance(value, (int, float)):
                style = ' s="2"' if name in date_columns else ""
                cells.append(f'<c r="{ref}"{style}><v>{value!r}</v></c>')
            else:
                toggle += 1
                if toggle % 2:
                    cells.append(f'<c r="{ref}" t="s"><v>{shared_ref(value)}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                                 f'{escape(value)}</t></is></c>')
        lines.append(f'<row r="{n}">{"".join(cells)}</row>')
    sheet = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_NS}><sheetData>'
             + "".join(lines) + "</sheetData></worksheet>")
    other = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_NS}><sheetData>'
             '<row r="1"><c r="A1" t="inlineStr"><is><t>Resumen</t></is></c></row>'
             "</sheetData></worksheet>")
    strings = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    sst = (f'<?xml version="1.0" encoding="UTF-8"?><sst {_NS} count="{len(shared)}" '
           f'uniqueCount="{len(shared)}">{strings}</sst>')
    styles = (f'<?xml version="1.0" encoding="UTF-8"?><styleSheet {_NS}>'
              '<numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/></numFmts>'
              '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/>'
              "</cellXfs></styleSheet>")
    sheets = [(data_sheet, "rId1"), ("Resumen", "rId2")]
    if summary_first:
        sheets.reverse()
    sheet_xml = "".join(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="{rid}"/>'
                        for i, (name, rid) in enumerate(sheets, start=1))
    flag = f'<workbookPr date1904="{1 if date1904 else 0}"/>'
    book = (f'<?xml version="1.0" encoding="UTF-8"?><workbook {_NS} {_RNS}>{flag}'
            f"<sheets>{sheet_xml}</sheets></workbook>")
    rels = ('<?xml version="1.0" encoding="UTF-8"?><Relationships '
            'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            "</Relationships>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", other)
    return buf.getvalue()
