"""Small random edge-case tables with nulls, duplicates, ties, orphaned keys and special characters.

All texts, mails and malformed records here are synthetic test data.
"""

from __future__ import annotations

import random
import re
from datetime import timedelta
from decimal import Decimal

from tests.support import utc

LARGE_ID = 2**40
OWNERS = {
    1: 1,
    2: 1,
    3: 1,
    -4: -2,
    5: -2,
    LARGE_ID: LARGE_ID,
    7: None,
    8: 4,
    9: 5,
    10: 5,
    11: 5,
    12: 6,
}
WORDS = [
    *'fee Fee ticket down Mon refund IR77 AB-12 7:15 it\'s "full" a\\b x:-:y a,b'.split(),
    "İz",
    "ΟΔΟΣ",
    "café",
    "😀",
    "𝒜𝒷",
    "٣٤",
    "m²",
    "_",
]
SEPARATORS = [" "] * 6 + ["\n", "\r\n", "\r", "\t", " ", " ", ", ", ""]
LABELS = [
    "Fee",
    "fee",
    "Day",
    "Payer's Ref",
    'Sum (1, 2, "x")',
    "ALL",
    "größe\\",
    "",
    "zone",
]
SCORES = [1.0, 0.9, 0.615, 0.5, 0.5, 0.3, 0.3, 0.125, 0.1, 0.05, 0.005, 0.0]
BAD_LITERALS = [
    None,
    "",
    "garbage",
    "[(1,2)]",
    "[,]",
    "[(0,1,'a'])",
    "[(-1,2,'a')]",
    "[(0.0,1,'a')]",
    "[(0,1,'a')(0,1,'a')]",
    "[(0,1,'a')] x",
    "[(0,1,'a',,)]",
    "[(0, 1,'a')]",
    "[(1,1,'a')]",
    "[(0,999,'a')]",
    f"[(0,{10**25},'others')]",
    "[(0,1,'oth\\ers')]",
]
TIMES = [
    None,
    utc(2023, 3, 31, 23, 30),
    utc(2023, 4, 1),
    utc(2023, 12, 31, 23, 59, 59, 999999),
    utc(2024, 1, 1),
    utc(2024, 6, 30, 20, 0, 0, 500000),
    utc(2024, 11, 3, 6, 30),
]
MATRICES = [
    None,
    "null",
    "{}",
    '{"a": {}}',
    '{"a": {"a": 1, "b\\u00e9\\"": -0}, "": {" A": -7}}\n',
    '{"a": {"a": 1}',
    '{"a": {"a": 1}} x',
    '{"a": {"a": 1.0}}',
    '{"a": {"a": 1e2}}',
    '{"a": {"a": "1"}}',
    '{"a": {"a": null}}',
    '{"a": null}',
    "{'a': {'a': 1}}",
    '{"a": {"a": 1, "\\u0061": 2}}',
    '{"a": {"a": 1}, "a": {"b": 1}}',
    '{"a": {"a": 01}}',
    *[
        f'{{"a": {{"a": 1, "b": {n}}}, "c": {{"d": 2}}}}'
        for n in (2**63 - 1, 2**63, -(2**63))
    ],
    '[{"a": {"a": 1}}]',
    '{"a": {"a": 1,}}',
    '{"a": {"a": true}}',
    "",
]
GOOD_CSV_TIMES = [
    "2023-05-04 09:12:00.25+05:30",
    "2024-02-29 23:59:59.999999-08",
    "2023-05-04 09:12:00+18",
]
CSV_TIMES = [
    *GOOD_CSV_TIMES * 9,
    "",
    "2023-02-29 00:00:00+00",
    "2023-05-04 09:12:00",
    "2023-05-04 24:00:00+00",
    "2023-05-04 09:12:60+00",
    "2023-05-04 09:12:00+18:01",
    "2023-05-04T09:12:00+00",
    "2023-05-04 09:12:00.1234567+00",
    "2023-05-04 09:12:00+00\n",
]
BAD_RECORDS = [
    "",
    "1,2",
    '1,"open,[],2',
    '1,a"b,[],2',
    '1,"a"b,[],2',
    "1,a\nb,[],2",
    ",,,,,,,",
]
BAD_INTEGERS = ["", "-1", "+1", " 1", "1\n", "1.0", "٣", str(2**63), "007"]


def _random_sentence(rng: random.Random) -> str:
    if rng.random() < 0.25:
        return rng.choice(
            ["fee IR77 Mon", "fee IR77 Mon", "fee IR77 down", "", "  ", "? !"]
        )
    words = [
        rng.choice(SEPARATORS) + rng.choice(WORDS) for _ in range(rng.randint(1, 7))
    ]
    return "".join(words)[rng.randint(0, 1) :] + rng.choice(["", "", " \n"])


def _random_spans(rng: random.Random, sentence: str) -> list[tuple]:
    word_offsets = [word.span() for word in re.finditer(r"\S+", sentence)]
    spans = []
    for _ in range(rng.randint(0, 3) if word_offsets else 0):
        start, end = rng.choice(word_offsets)
        if rng.random() < 0.3:
            start, end = sorted(rng.sample(range(len(sentence) + 1), 2))
        spans.append(
            (start, end, rng.choice(LABELS[: rng.choice([3, 3, len(LABELS)])]))
        )
    return spans + spans[: rng.random() < 0.2]


def _random_span_literal(rng: random.Random, spans: list[tuple]) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(BAD_LITERALS)
    pad = rng.choice(["", " ", "\n\t"])
    quote = rng.choice("'\"")
    brackets = rng.choice(["()", "[]"])
    triples = []
    for start, end, label in spans:
        escaped = label.replace("\\", "\\\\").replace(quote, "\\" + quote)
        body = f"{pad}{start:02d}{pad},{end},{pad}{quote}{escaped}{quote}{rng.choice(['', ','])}"
        triples.append(brackets[0] + body + pad + brackets[1])
    trailing_comma = rng.choice(["", ","]) if spans else ""
    return f"{pad}[{pad}{f'{pad},'.join(triples)}{trailing_comma}{pad}]{pad}"


def _random_beam(
    rng: random.Random, sentence: str, gold_spans: list[tuple]
) -> dict | None:
    spans = [span for span in gold_spans if rng.random() < 0.8]
    if rng.random() < 0.5:
        spans += _random_spans(rng, sentence) + rng.choice(
            [[], [(2, 2, "Fee")], [(5, 1, "others")]]
        )
    beam = {
        "score": rng.choice(SCORES),
        "ents": [
            {"ent_text": sentence[start:end], "label": label}
            for start, end, label in spans
        ],
        "locs": [
            {"start_pos": start, "end_pos": end, "label": None}
            for start, end, _ in spans
        ],
    }
    entity = {"ent_text": "x", "label": "Fee"}
    location = {"start_pos": 0, "end_pos": 1}
    corruptions = [
        *({"score": score} for score in (None, float("nan"), 1.5, -0.1)),
        {"ents": None},
        {"locs": None},
        {"ents": None, "locs": None},
        {"ents": [entity], "locs": []},
        *(
            {"ents": [ent], "locs": [location]}
            for ent in (None, {"label": "Fee"}, {"ent_text": "x"})
        ),
        *(
            {"ents": [entity], "locs": [loc]}
            for loc in (None, {"start_pos": 0}, {"end_pos": 1})
        ),
    ]
    return (
        rng.choice([None, *(beam | c for c in corruptions)])
        if rng.random() < 0.15
        else beam
    )


def _format_csv_record(rng: random.Random, fields: list) -> str:
    if rng.random() < 0.1:
        return rng.choice(BAD_RECORDS)
    texts = ["" if field is None else str(field) for field in fields]
    needs_quotes = [re.search('[",\r\n]', text) or rng.random() < 0.3 for text in texts]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    return ",".join(
        escaped if use_quotes else raw
        for escaped, raw, use_quotes in zip(quoted, texts, needs_quotes)
    )


def generate_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def random_use_case_id():
        return maybe_null(rng.choice([1, 1, 1, 2, 3, -4, 5, LARGE_ID, 7, 99]))

    def random_application_id():
        return maybe_null(rng.choice([1, 1, -2, LARGE_ID, 4, 5, 6, 99]))

    def random_int_field():
        return (
            rng.choice(BAD_INTEGERS)
            if rng.random() < 0.12
            else rng.choice([1, 2, 3, LARGE_ID])
        )

    gold_by_id = {}
    for example_id in [*range(-20, 130), *range(LARGE_ID, LARGE_ID + 10)]:
        sentence = _random_sentence(rng)
        gold_by_id[example_id] = (
            sentence,
            _random_spans(rng, sentence),
            random_use_case_id(),
        )
    examples = [
        (
            example_id,
            maybe_null(sentence),
            _random_span_literal(rng, spans),
            use_case_id,
            rng.choice(TIMES),
        )
        for example_id, (sentence, spans, use_case_id) in gold_by_id.items()
    ]
    # Application 5 has three balanced classes and no terms; application 6 has only a holdout row.
    tokenless_examples = {200: 9, 201: 10, 202: 11, 203: 9, 208: 12}
    examples += [
        (i, "" if i % 2 else "?", "[]", use_case_id, TIMES[1])
        for i, use_case_id in tokenless_examples.items()
    ]

    model_names = ["Model1", "Model1", "Model2", "Model2", "model1", None]
    registry = [
        {
            "model_id": model_id,
            "model_name": rng.choice(model_names),
            "threshold": rng.choice([None, 0.0, 0.3, 0.3, 0.42, 0.5, 1.0]),
            "efficiency": maybe_null(50.0),
            "model_version": rng.choice([None, Decimal("1.0"), Decimal("2.9")]),
            "status": rng.choice([True, True, True, False, None]),
            "created": rng.choice(TIMES),
            "updated": rng.choice(TIMES),
            "use_case_id": rng.choice(
                [random_use_case_id(), random_use_case_id(), random_use_case_id(), 8, 9]
            ),
            "model_matrix": matrix,
        }
        for model_id, matrix in enumerate(MATRICES, start=-2)
    ]
    competing_models = registry[:2]
    for model, name in zip(competing_models, ["Model1", "Model2"]):
        model.update(model_name=name, use_case_id=1)

    predictions = []
    for prediction_id in rng.sample(range(-50, 1000), 500):
        model = rng.choice(
            [*registry, *competing_models * 4, {"model_id": 404, "use_case_id": 1}]
        )
        matching_ids = [
            i
            for i, (_, _, use_case_id) in gold_by_id.items()
            if use_case_id == model["use_case_id"]
        ]
        example_id = rng.choice(
            matching_ids if matching_ids and rng.random() < 0.9 else list(gold_by_id)
        )
        sentence, spans, _ = gold_by_id[example_id]
        beams = [
            _random_beam(rng, sentence, spans)
            for _ in range(rng.choice([0, 1, 2, 3, 5, 18]))
        ]
        referenced_id = maybe_null(example_id if rng.random() < 0.95 else 4040)
        predictions.append(
            (
                prediction_id,
                model["model_id"],
                referenced_id,
                maybe_null(sentence),
                maybe_null(beams),
            )
        )

    folders = ["/m/modelfiles/u/1"] * 4
    folders += [None, "/m/Modelfiles/u", "modelfiles", "amodelfilesb" * 2]
    saves = [
        (
            save_id,
            rng.choice(TIMES[1:]),
            random_use_case_id() or 12,
            rng.choice(model_names[:-1]),
        )
        + (rng.choice(folders), *(maybe_null(rng.random()) for _ in range(4)))
        + (maybe_null("score"), rng.choice(MATRICES), "[]")
        for save_id in rng.sample(range(-10, 200), 70)
    ]

    mails = []
    for mail_id in range(-5, 75):
        received_at = rng.choice(TIMES[1:])
        delay = rng.choice([0, -60, 3600, 3600.000001, 9 * 86400])
        sent_at = maybe_null(received_at - timedelta(seconds=delay))
        mails.append(
            (
                mail_id,
                random_application_id(),
                maybe_null(_random_sentence(rng)),
                sent_at,
                received_at,
            )
        )

    training_records = [
        "id,sentence,entities,use_case_id",
        '"id",sentence,"entities",use_case_id',
    ]
    training_records += [
        _format_csv_record(rng, [row[0], row[1], row[2], random_int_field()])
        for row in examples
    ]
    catalog_records = ["id,name,status,created,updated,use_case_id,user_id", ",,,,,,"]
    for _ in range(150):
        status = rng.choice(["True", "False"] * 4 + ["", "true"])
        timestamps = rng.choices(CSV_TIMES, k=2)
        fields = [
            random_int_field(),
            rng.choice(LABELS),
            status,
            *timestamps,
            random_int_field(),
            maybe_null(1),
        ]
        catalog_records.append(_format_csv_record(rng, fields))

    def random_build_step():
        name = rng.choice(["classifier", "classifier", *model_names])
        return maybe_null(
            {"model_name": name, "enabled": rng.choice([True] * 4 + [False, None])}
        )

    return {
        "use_cases": list(OWNERS.items()),
        "training_examples": examples,
        "entity_catalog": [
            (
                i,
                maybe_null(rng.choice(LABELS)),
                maybe_null(i % 2 == 0),
                None,
                None,
                random_use_case_id(),
            )
            for i in range(40)
        ],
        "model_registry": registry,
        "predicted_docs": predictions,
        "model_saves": saves + rng.sample(saves, 15),
        "inbox_mails": mails + rng.sample(mails, 15),
        "training_csv": [
            (i - 7, rng.choice([1, 1, 2]), record)
            for i, record in enumerate(training_records)
        ],
        "catalog_csv": list(enumerate(catalog_records)),
        "build_requests": [
            (
                i,
                random_use_case_id(),
                random_application_id(),
                maybe_null([random_build_step() for _ in range(rng.randint(0, 4))]),
            )
            for i in range(50)
        ],
    }
