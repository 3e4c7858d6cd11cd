from pathlib import Path

from newsflow.llm import licence_scan
from newsflow.llm.licence_scan import known_licences, scan_licences
from tests.llm.tables import documents, odd_documents


def test_rewritten_licences_are_found(spark):
    licences = known_licences(spark)
    mit = max((r.text for r in licences.where("licence = 'MIT'").collect()), key=len)
    texts = {1: mit, 2: "Copyright (c) 1999 A. Nobody\n" + mit.upper().replace(",", " ,").replace("\n", "  \r\n"),
             3: mit.replace("sublicense", "sub-license").replace("NONINFRINGEMENT", "non-infringement"),
             4: mit + "\nAnd one more condition.", 5: "A text.\n  released under the M.I.T. licence\nMore.",
             6: "A text.\n * Released under the MIT Licence!\nLicensed under CC BY 4.0\n", 7: None, 8: ""}
    found = {r.doc_id: (r.licence, r.notices) for r in scan_licences(documents(spark, texts), licences).collect()}
    assert [found[i][0] for i in (1, 2, 3, 4)] == ["MIT", "MIT", "MIT", None]
    assert found[5] == (None, []) and found[6] == (None, ["CC-BY-4.0", "MIT"])
    assert found[7] == found[8] == (None, [])


def test_whole_licences_are_found_however_they_are_laid_out(spark):
    full = {p.stem: p.read_text() for p in (Path(licence_scan.__file__).parent / "licences").glob("*.txt")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(full)
    texts, want = {}, {}
    for name, text in full.items():
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for layout in (text, " ".join(text.split()), text.replace("\n", "\r\n  "), terms + end):
            want[len(texts)], texts[len(texts)] = name, layout
    found = {r.doc_id: r.licence for r in scan_licences(documents(spark, texts), known_licences(spark)).collect()}
    assert found == want


def test_titles_and_copyright_statements_do_not_matter(spark):
    folder = Path(licence_scan.__file__).parent / "licences"
    mit, isc, bsd, apache = ((folder / f"{n}.txt").read_text() for n in ("MIT", "ISC", "BSD-3-Clause", "Apache-2.0"))
    terms = bsd[bsd.index("Redistribution"):].replace("the University", "Nobody & Sons").replace("THE REGENTS", "THE COPYRIGHT HOLDERS")
    texts = {1: "MIT License\n\nCopyright (c) 2020 A. Nobody\n\n" + mit, 2: "The MIT License (MIT)\n" + mit,
             3: "MIT License Copyright (c) 2020 A. Nobody " + " ".join(mit.split()), 4: "ISC License\n\n© 2020, A. Nobody\n" + isc,
             5: "BSD 3-Clause License\n\nCopyright (c) 2020, A. Nobody\nAll rights reserved.\n\n" + terms,
             6: apache.replace("[yyyy] [name of copyright owner]", "2020 A. Nobody"), 7: "Licensed under CC BY 4.0. (c) 2020 A. Nobody"}
    found = {r.doc_id: (r.licence, r.notices) for r in scan_licences(documents(spark, texts), known_licences(spark)).collect()}
    assert [found[i][0] for i in range(1, 8)] == ["MIT", "MIT", "MIT", "ISC", "BSD-3-Clause", "Apache-2.0", "CC-BY-4.0"]
    assert found[7][1] == ["CC-BY-4.0"]


def test_odd_rows(spark):
    odd, licences = odd_documents(spark), known_licences(spark)
    assert scan_licences(odd, licences).count() == odd.count()
    assert scan_licences(odd.limit(0), licences).count() == 0
    assert scan_licences(odd, licences.limit(0)).where("licence is not null").count() == 0
