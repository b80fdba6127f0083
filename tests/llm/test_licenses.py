import random
import re
from collections import Counter

import pytest

from swayline.llm.license_notices import TEMPLATES
from swayline.llm.licenses import BLOCK_END_PATTERN, TOKEN_PATTERN, scan_licenses
from tests.llm.corpus import Doc, ascii_lower, documents, make_edge_case_docs, prose


def brute_force_license_matches(text, percent):
    def tokenize(passage):
        return set(re.findall(TOKEN_PATTERN, ascii_lower(passage)))

    return sorted(
        (index, label, len(tokenize(template) & block) / len(tokenize(template)))
        for index, block in enumerate(
            map(tokenize, re.split(BLOCK_END_PATTERN, text or "", flags=re.A))
        )
        for label, templates in TEMPLATES.items()
        for template in templates
        if 100 * len(tokenize(template) & block) >= percent * len(tokenize(template))
    )


@pytest.mark.parametrize("percent", [90, 60])
def test_license_scan_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    docs = make_edge_case_docs()
    notices = [
        template.split() for templates in TEMPLATES.values() for template in templates
    ]
    for doc_id in range(300):
        notice = rng.choice(notices)
        corrupted = rng.sample(notice, len(notice) - rng.randint(0, len(notice) // 2))
        docs.append(
            Doc(
                doc_id, f"{prose(doc_id, doc_id % 20)} {' '.join(corrupted)} and so on."
            )
        )

    rows = scan_licenses(documents(spark, docs), containment=percent / 100).collect()
    actual = Counter((row.doc_id, *map(tuple, row.matches)) for row in rows)
    assert actual == Counter(
        (doc.doc_id, *brute_force_license_matches(doc.text, percent)) for doc in docs
    )
    assert sum(bool(row.matches) for row in rows) > 50


def test_reports_phrase_positions_and_notice_labels(spark):
    expected = {
        "MIT-License. x mit\nlicense": (5, 2, 0, 3, "mit", "mit", 0.0),
        "a General. Public license; APACHE license": (
            6,
            2,
            1,
            4,
            "apache,gpl",
            "apache,gpl",
            0.0,
        ),
        "submit license, mit licenses, mit\u00a0license mit": (
            6,
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
        "Licensed under CC BY-NC 4.0.": (7, 0, None, None, "", "cc-by-nc", 1.0),
        "GNU Lesser General\n# Public License": (5, 1, 2, 2, "gpl", "gpl,lgpl", 1.0),
        "All of it. Rights are reserved.": (6, 0, None, None, "", "", 0.0),
        None: (0, 0, None, None, "", "", 0.0),
    }
    result_df = scan_licenses(
        documents(spark, [Doc(*row) for row in enumerate(expected)])
    )
    assert [row[1:-1] for row in sorted(result_df.collect())] == list(expected.values())


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
