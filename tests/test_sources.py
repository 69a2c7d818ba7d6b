"""Readers of delivered files: workbooks and transaction text files (all rows made up for the test)."""

import datetime as dt
import os
import tempfile
import zipfile

from cardwarden.sources.files import read_transaction_files
from cardwarden.sources.feeds import read_transactions

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(path, rows, shared=True):
    strings = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows)
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>'
                   f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
        if shared:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')


def test_transaction_text_files_by_header_name(spark):
    d = tempfile.mkdtemp(prefix="txt-")
    with open(os.path.join(d, "transactions_01032025.txt"), "w") as f:
        f.write("amount;transaction_id;transaction_date;card_num;oper_type;oper_result;terminal;extra\n")
        f.write("1046,40;1;2025-03-01 09:00:00;0000 0000 0000 0001;PAYMENT;SUCCESS;T0001;x\n")
        f.write("15;2;2025-03-01 09:05:00;0000 0000 0000 0001;PAYMENT;REJECT;T0001;y\n")
        f.write("abc;3;2025-03-01 09:06:00;0000 0000 0000 0001;PAYMENT;REJECT;T0001;z\n")
    typed = read_transactions(read_transaction_files(spark, [d])).orderBy("trans_id").collect()
    assert [str(r["amt"]) if r["amt"] is not None else None for r in typed] == ["1046.40", "15.00", None]
    assert typed[0]["trans_date"] == dt.datetime(2025, 3, 1, 9, 0, 0)
