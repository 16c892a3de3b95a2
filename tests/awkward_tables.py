"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the model replies, corrupted bytes and malformed markup. Tables contain duplicate rows,
orphaned foreign keys and skew (one key holds about a third of the rows), but rows sharing a primary key are identical.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np

from stewardlake.schemas import INDICATORS
from tests.support import Record

EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    "NA",
    " padded ",
    'a|b,"c"',
    "two\nlines\r\n",
    "back\\slash\\",
    "007",
    "é" * 20,
    "💊" * 21,
]
BIG_ID = 2**40

_DRUGS = ["J01CA04", "J01CR02", "J01DD04", "P01AB01", "A07AA02"]
_DIAGNOSES = ["Pneu", "PNEU", "Proph CNS", "COVID-19", "d" * 45]
_INDICATIONS = ["CAI", "HAI1", "UNK"]
_SUBREGIONS = ["005", "5", "155"]
_EDGE_CASE_DURATIONS = [None, 0.0, -30.0, 90.5, 9999.0]
_START = datetime(2026, 4, 1)


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate all twelve input tables deterministically from the seed."""
    rng = random.Random(seed)
    return {
        **_generate_prescribing_tables(rng),
        **_generate_knowledge_tables(rng),
        "site_pages": _generate_site_pages(rng),
    }


def _sample_skewed_value(
    rng: random.Random,
    typical_values: list,
    edge_cases: list = EDGE_CASE_STRINGS,
    oddness: float = 0.15,
):
    """Sample an edge case with probability `oddness`, otherwise a typical value skewed towards the first."""
    if rng.random() < oddness:
        return rng.choice(edge_cases)
    return typical_values[0] if rng.random() < 0.33 else rng.choice(typical_values)


def _add_duplicates(rng: random.Random, rows: list[Record]) -> list[Record]:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _generate_prescribing_tables(rng: random.Random) -> dict[str, list[Record]]:
    codes_by_list = {
        "antimicrobial": _DRUGS,
        "diagnosis": [*_DIAGNOSES, "x" * 51],
        "indication": _INDICATIONS,
        "subtype": ["PRIMARY", "TERTIARY"],
        "subregion": _SUBREGIONS,
    }
    codes = [
        (name, code)
        for name, list_codes in codes_by_list.items()
        for code in list_codes
    ]
    code_lists = [
        {
            "id": BIG_ID + n,
            "list_name": name,
            "code": code,
            "label": _sample_skewed_value(rng, [f"Label {n}"], [None, "l" * 60, ""]),
        }
        for n, (name, code) in enumerate(codes)
    ]
    iso_codes = ["NA", "BE", "be", "ÅX", "ZW", "i" * 37]
    countries = [
        {
            "iso": iso,
            "name": _sample_skewed_value(rng, [f"Land {iso}"], [None, "n" * 51]),
            "sub_region_code": _sample_skewed_value(rng, _SUBREGIONS),
        }
        for iso in iso_codes
    ]
    institutions = [
        {
            "institution_id": BIG_ID + n,
            "institution_name": _sample_skewed_value(
                rng,
                ["General Hospital", f"Клиника {n}"],
                [*EDGE_CASE_STRINGS, "h" * 51],
            ),
            "country_code": _sample_skewed_value(rng, iso_codes),
            "sub_region_code": _sample_skewed_value(rng, _SUBREGIONS),
            "institution_subtype_code": _sample_skewed_value(
                rng, codes_by_list["subtype"]
            ),
        }
        for n in range(10)
    ]
    surveys = [
        {
            "id": n if n % 2 else BIG_ID + n,
            "id_inquiry": rng.choice([29, 30, 33, 33, 35, 36, 37, 38]),
            "id_institution": _sample_skewed_value(
                rng, [row["institution_id"] for row in institutions], [-1]
            ),
            "outpatients_included": _sample_skewed_value(rng, [1], [0, 2, None]),
        }
        for n in range(24)
    ]
    dates = [
        "2025-02-03",
        "2024-02-29T23:59:59",
        "2025-03-30 02:30:00",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ]
    invalid_dates = [
        "2025-02-30",
        "0000-01-01",
        "03/02/2025",
        "2025-2-3",
        "2025-02-03\n",
        "2025-02-03 24:00:00",
        "2025",
    ]
    units = [
        {
            "id": _sample_skewed_value(
                rng,
                [f"unit-{n}"],
                [f"{n}".ljust(38, "u"), f"{n}".ljust(41, "u"), f" Ü|{n}"],
                0.1,
            ),
            "survey_id": _sample_skewed_value(
                rng, [row["id"] for row in surveys], [-7]
            ),
            "survey_date": _sample_skewed_value(
                rng, dates, invalid_dates + EDGE_CASE_STRINGS[:3], 0.4
            ),
            "medical_specialty_type": _sample_skewed_value(
                rng, ["URGENT", "DAY_CARE"], [*EDGE_CASE_STRINGS, "s" * 51]
            ),
            "nbr_of_doctors": _sample_skewed_value(
                rng, [3, 99, -99], [None, 100, -100]
            ),
            "nbr_of_pharmacists": _sample_skewed_value(rng, [0, 1], [None, 2**31 - 1]),
        }
        for n in range(40)
    ]
    patients = [
        {
            "id": _sample_skewed_value(
                rng,
                [f"patient-{n}"],
                [f"{n}".ljust(38, "p"), f"{n}".ljust(41, "p"), f'"{n}"'],
                0.05,
            ),
            "unit_registration_id": _sample_skewed_value(
                rng, [row["id"] for row in units]
            ),
            "age_group": _sample_skewed_value(rng, ["ADULT", "CHILD", "adult"]),
            "gender": _sample_skewed_value(rng, ["FEMALE", "MALE", "MALE "]),
            "weight": _sample_skewed_value(
                rng,
                [rng.randrange(1, 600) / 4],
                [None, 0.0, -1.0, 15.0, 150.0, 150.25, 999.996, 3200.0],
            ),
            "birth_weight": _sample_skewed_value(
                rng, [None, 3.125, 2.675], [999.99, 1000.0]
            ),
            "symptom_codes": _sample_skewed_value(
                rng,
                ["b,a,a", "COUGH", " a | B,,é"],
                [*EDGE_CASE_STRINGS, ",", "long," * 101],
            ),
        }
        for n in range(150)
    ]

    def generate_treatment(n: int, exported_at: datetime) -> Record:
        return {
            "id": f"treatment-{n}" if n % 50 else f"{n}".ljust(37, "t"),
            "outpatient_id": _sample_skewed_value(rng, [row["id"] for row in patients]),
            "atc5_code": _sample_skewed_value(
                rng, _DRUGS, [*EDGE_CASE_STRINGS, "j01ca04", " J01CA04", "J0"]
            ),
            "prescription_type": _sample_skewed_value(rng, ["NEW", "ONGOING"]),
            "single_unit_dose": _sample_skewed_value(
                rng,
                [500.0, 0.125, rng.randrange(1, 4000) / 2],
                [None, 0.0, -5.0, 1.2e8],
            ),
            "dose_unit": _sample_skewed_value(rng, ["mg", "g", "MG", "IU"]),
            "daily_doses": _sample_skewed_value(
                rng, [3.0, 0.33, 0.5, 2.5], [None, -2.5, 99999.5]
            ),
            "therapy_intended_duration_known": _sample_skewed_value(
                rng, ["1", "Y", "y", "yEs", "true", "0", "1.0"]
            ),
            "therapy_intended_duration": _sample_skewed_value(
                rng, [7.0, float(rng.randrange(4, 12))], _EDGE_CASE_DURATIONS
            ),
            "diagnosis_code": _sample_skewed_value(
                rng, _DIAGNOSES, [*EDGE_CASE_STRINGS, "pneu", " covid-19 "]
            ),
            "indication_code": _sample_skewed_value(rng, _INDICATIONS),
            **{
                name: _sample_skewed_value(
                    rng, ["YES", "NO", "no", "UNKNOWN", "YES "], oddness=0.1
                )
                for name in INDICATORS
            },
            "exported_at": exported_at,
        }

    export_times = [
        datetime(2024, 12, 29, 23, 59, 59, 999999),
        datetime(2025, 1, 1),
        datetime(2025, 3, 30, 2, 30),
    ]
    export_times += [
        datetime(2025, 12, 31, 23, 59, 59, 1),
        datetime(2026, 1, 1),
        datetime(2026, 6, 1),
    ]
    treatments = []
    for n in range(220):
        first_export, *later_exports = sorted(
            rng.sample(export_times, rng.choice([1, 1, 2, 3]))
        )
        treatments.append(generate_treatment(n, first_export))
        for exported_at in later_exports:
            updated_fields = dict(
                rng.sample(
                    list(generate_treatment(n, exported_at).items()),
                    rng.choice([0, 1, 6]),
                )
            )
            treatments.append(
                {**treatments[-1], **updated_fields, "exported_at": exported_at}
            )
    return {
        "code_lists": code_lists,
        "countries": countries,
        "institutions": institutions,
        "surveys": surveys,
        "unit_registrations": _add_duplicates(rng, units),
        "outpatients": _add_duplicates(rng, patients),
        "treatments": _add_duplicates(rng, treatments),
    }


def _generate_text(rng: random.Random, num_words: int) -> str:
    separators = [" "] * 12 + [". ", "\n", "\n\n", "\r\n", "\xa0", "  ", "\n\n\n"]
    vocabulary = ["dose", "ward", "übung", "抗菌薬", "💊", "survey", "a" * 40, "form"]
    return "".join(
        rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_words)
    )


def _generate_knowledge_tables(rng: random.Random) -> dict[str, list[Record]]:
    np_rng = np.random.default_rng(rng.randrange(2**32))
    centroids = np_rng.normal(size=(4, 768))
    invalid_embeddings = [
        [0.0] * 768,
        [1.0] * 384,
        [],
        [float("nan")] + [1.0] * 767,
        [float("inf")] * 768,
        [None] + [1.0] * 767,
    ]

    def generate_embedding() -> list[float]:
        return (
            rng.choice(list(centroids))
            + np_rng.normal(size=768) * rng.choice([0.2, 0.6, 1.5])
        ).tolist()

    doc_ids = [f"doc{n}" for n in range(14)] + ["DOC0", " doc0", ""]
    catalog = [
        {
            "id": doc_id,
            "filename": f"{doc_id}.md",
            "title": rng.choice(["Protocol", "", "Überblick"]),
            "language": rng.choice(["en", "fr"]),
            "doc_type": "protocol",
            "version": rng.randrange(1, 4),
            "status": _sample_skewed_value(
                rng, ["ingested"], ["pending", "failed"], 0.3
            ),
            "chunk_count": rng.choice([0, 6, 6]),
            "created_at": _START - timedelta(days=9),
            "updated_at": _START - timedelta(days=rng.randrange(3)),
        }
        for doc_id in doc_ids[:7]
    ]
    shared_embedding = generate_embedding()
    vectors = [
        {
            "chunk_id": f"{doc_id}::chunk::{index}",
            "doc_id": _sample_skewed_value(rng, [doc_id], [None], 0.05),
            "filename": _sample_skewed_value(rng, [f"{doc_id}.md"]),
            "text": _sample_skewed_value(
                rng,
                [_generate_text(rng, 12)],
                [None, "", "a\n\n---\n\nb", "i DON'T have enough information."],
            ),
            "chunk_index": _sample_skewed_value(rng, [index], [None, 0, 9], 0.08),
            "language": _sample_skewed_value(rng, ["en", "fr"], [None, "pt", "EN", ""]),
            "doc_type": _sample_skewed_value(rng, ["faq"], [None]),
            "embedding": _sample_skewed_value(
                rng,
                [
                    shared_embedding,
                    generate_embedding(),
                    generate_embedding(),
                    [2 * x for x in shared_embedding],
                ],
                invalid_embeddings,
                0.1,
            ),
        }
        for doc_id in doc_ids[1:10]
        for index in range(6)
    ]
    edge_case_contents = [
        None,
        b"",
        b" \xc2\xa0\n\xe3\x80\x80",
        b"a\xffb\xe2\x82",
        b"\xef\xbb\xbfmark\r\n",
    ]
    edge_case_contents += [b"x" * 1100, b"\x1ckept\x1f"]
    edge_case_filenames = [
        None,
        "",
        ".txt",
        "notes.",
        "notes",
        "a.docx",
        "a.txt ",
        "..md",
        "dir.md/file",
        "two\nlines.TXT",
    ]
    requests = [
        {
            "request_id": BIG_ID + request_id,
            "requested_at": _START + timedelta(hours=rng.randrange(30)),
            "request_type": _sample_skewed_value(
                rng,
                ["update", "upload", "upload", "delete", "get"],
                ["UPLOAD", "purge"],
                0.05,
            ),
            "doc_id": _sample_skewed_value(rng, doc_ids, oddness=0),
            "filename": _sample_skewed_value(
                rng, ["a.txt", "B.MD", "v1.2.md", "scan.PDF"], edge_case_filenames
            ),
            "title": _sample_skewed_value(
                rng, [f"Title {request_id}"], [None, "", " "], 0.3
            ),
            "language": _sample_skewed_value(
                rng, ["fr", "es"], [None, "", "French"], 0.4
            ),
            "doc_type": _sample_skewed_value(
                rng, ["faq", "form"], [None, None, "", "", "FAQ"], 0.4
            ),
            "file_bytes": _sample_skewed_value(
                rng,
                [_generate_text(rng, rng.choice([5, 90, 400])).encode()],
                edge_case_contents,
                0.3,
            ),
        }
        for request_id in range(140)
    ]
    replies = [
        "Here:\n```SQL\nSELECT count(*) AS n\nFROM dim_patient;\n```\n```\nselect 2;\n```",
        "\xa0```sql\nselect 1\n```\n",
        "Preselected; SELECT 1;",
        "SEL```ECT gender FROM dim_patient WHERE false; ````sql`",
        "I DON'T HAVE ENOUGH INFORMATION",
        "I don’t have enough information",
    ]
    questions = [
        {
            "question_id": BIG_ID + question_id,
            "asked_at": _START + timedelta(hours=rng.randrange(72), microseconds=-1),
            "question": _sample_skewed_value(
                rng,
                [_generate_text(rng, 11), "Why?"],
                [None, "", "Hi", "   ", "💊" * 1000, "q" * 1001],
            ),
            "language": _sample_skewed_value(
                rng, ["en", "fr", "pt", "de", None], ["", "EN", "en\n", "eng", "é"]
            ),
            "top_k": _sample_skewed_value(rng, [None, 1, 2, 3, 10], [0, 11, -1]),
            "embedding": _sample_skewed_value(
                rng,
                [
                    generate_embedding(),
                    generate_embedding(),
                    shared_embedding,
                    [-x for x in shared_embedding],
                ],
                [None, *invalid_embeddings],
            ),
            "logged_reply": _sample_skewed_value(rng, replies),
        }
        for question_id in range(70)
    ]
    return {
        "document_catalog": catalog,
        "chunk_vectors": vectors,
        "document_requests": _add_duplicates(rng, requests),
        "questions": _add_duplicates(rng, questions),
    }


def _generate_site_pages(rng: random.Random) -> list[Record]:
    paths = ["", "/", "/fr", "/fr/a/", "/french/b", "/de/c?page=2", "/ja/d#top", "/a b"]
    paths += ["/e.pdf", "/e.pdf?v=1", "/f.txt", *(f"/es/page{n}" for n in range(8))]

    def generate_html(base_url: str) -> bytes:
        hrefs = [
            rng.choice([base_url + path, path or base_url])
            for path in rng.sample(paths, 3)
        ]
        hrefs += rng.sample(
            [
                "../gone",
                "#top",
                "?a=1&amp;b=2",
                "mailto:x@y.example",
                f"{base_url}.evil/",
                base_url,
            ],
            2,
        )
        anchor_templates = ['<a href="{}">go</a>', "<li><A class=x HREF='{}'>go</A>"]
        anchors = [rng.choice(anchor_templates).format(href) for href in hrefs]
        title = rng.choice(["<title> Q &amp; A </title>", "<title></title>", ""])
        return (
            f"<!DOCTYPE html><head>{title}<style>p>a{{}}</style><script>x=\"<a href='/hidden'></p>\"</script></head>"
            f"<nav>menu<nav>inner</nav>{anchors[0]}</nav><p>&nbsp;{_generate_text(rng, rng.choice([3, 40, 150]))}"
            f"<!-- <a href='/draft'> -->1 &lt; 2<p><a name=n></a>{''.join(anchors)}<FOOTER>{anchors[1]}</FOOTER>"
        ).encode() + rng.choice([b"", b"\xff"])

    fetches = []
    for base_url in [
        "https://one.example",
        "https://two.example",
        "https://one.example/es",
    ]:
        host = base_url.removesuffix("/es")
        bodies = {path: [generate_html(host), generate_html(host)] for path in paths}
        for path in paths + [
            _sample_skewed_value(rng, paths, oddness=0) for _ in range(25)
        ]:
            default_type = (
                "application/pdf" if "." in path else "text/html; charset=utf-8"
            )
            edge_case_types = [
                None,
                "TEXT/HTML",
                "image/png",
                "text/html, application/pdf",
            ]
            content_type = _sample_skewed_value(
                rng, [default_type], edge_case_types, 0.15 if path else 0
            )
            fetches.append(
                {
                    "base_url": base_url,
                    "url": host + path,
                    "fetched_at": _START + timedelta(days=rng.randrange(4)),
                    "http_status": content_type
                    and _sample_skewed_value(rng, [200], [399, 400, 404, None]),
                    "content_type": content_type,
                    "body": content_type and rng.choice(bodies[path]),
                }
            )
    rng.shuffle(fetches)
    return _add_duplicates(
        rng, [{**fetch, "fetch_id": BIG_ID + n} for n, fetch in enumerate(fetches)]
    )
