"""Edge-case JSON strings and payloads. All data is synthetic, including the corrupt values."""

import json
import random

from tests.plain import b64

SQL_COMPATIBLE_OBJECTS = [
    '{"laptop_ID":1,"Company":"Acme","OpSys":"Linux","Price_euros":9.5}',
    "{}",
    " { \r\n } \n",
    '\t{\n  "a": [1,\n 2]\n}\r\n',
    '{"a":{"b":["ñ","😀","\\u00f1","\\ud83d\\ude00"]},"n":null}',
    '{"processed_at":"old"}',
    '{"processed_at":null,"a":599.0}',
    '{"processed\\u005fat":{"deep":[1]},"inner":{"processed_at":"stays"}}',
    '{"a":NaN,"b":Infinity,"c":-Infinity}',
    '{"a":NaN,"s":"NaN","t":"x, NaN]","q":"\\"","b":[-Infinity ,1e999,-2.5E+400],"processed_at":"old"}',
    '{"big":'
    + "1234567890" * 5
    + ',"tiny":1e-7,"fraction":0.'
    + "123" * 20
    + ',"processed_at":1}',
    '{"text":"} \\n { +INF -INF +Infinity","":"","a.b":"\\\\"}',
    '{"laptop_ID":9223372036854775807,"Company":"","Price_euros":" -5.99e+02 "}',
    '{"laptop_ID":9223372036854775808,"Company":5,"OpSys":["x"],"Price_euros":true}',
    '{"laptop_ID":"7","Company":null,"OpSys":{"a":1},"Price_euros":{"Price_euros":3}}',
    '{"laptop_ID":7.0,"company":"lower","Price_euros":NaN}',
    '{"laptop_id":8,"Price_euros":123456789012345678901234567890}',
    '{"laptop_ID":-0,"Price_euros":1e30}',
    '{"Price_euros":null,"processing_date":"hidden","_corrupt_record":1}',
    '{"_seal":"x","_rejected":"y","laptop_ID":3}',
    '{"_seal":1,"_rejected":null,"Company":"true","OpSys":"12"}',
    '{"Company":1e999,"OpSys":false,"processed_at":-1.5e-7,"Inches":"wide","extra":[]}',
    '{"laptop_ID":"","Inches":"","extra":"","Price_euros":1e999}',
    '{"deep":' + '[{"k":' * 40 + "1" + "}]" * 40 + "}",
]

JSON_OBJECTS = [
    *SQL_COMPATIBLE_OBJECTS,
    # DuckDB rejects unpaired surrogates and uses the first value of a duplicate key.
    r'{"processed_at":0,"half":"\ud83d","no escape":"\\ud83d","both":"\\😀 \ude00"}',
    '{"a":1,"a":2,"b":{"c":1,"c":[]}}',
    '{"Price_euros":1,"Price_euros":"269.99","processed_at":"a","processed_at":"b"}',
    '{"laptop_ID":1,"laptop_ID":null,"Company":"a","Company":null,"Price_euros":1,"Price_euros":null}',
]

CASE_MISMATCHED_OBJECTS = [
    '{"company":"a","COMPANY":5,"Company":null,"Laptop_ID":1,"laptop_ID":"1","_company":"b","company_2":"c"}',
    '{"opsys":"a","OpSys":"b","OPSYS":null,"price_euros":" 5 ","Price_euros":"n/a","PRICE_EUROS":[5]}',
    '{"\\u0063ompany":"a","company":1,"opſys":"x","laptop_id":1.0,"PROCESSING_DATE":1,"Processed_at":2,"seal":3}',
    '{"Company":"first","Company":"last","laptop_ID":1,"laptop_ID":null,"extra":{"tags":1,"Tags":[{"a":1},{"A":1}]}}',
    '{"company":"a"} x',
]

NON_OBJECT_JSON = ['[{"a":1}]', "[]", "3", "null", "true", "NaN", '"{\\"a\\":1}"']

INVALID_JSON = [
    "",
    "  ",
    '{"a":',
    '{"a":"cut',
    "{'a':1}",
    "{a:1}",
    "{NaN:1}",
    '{"a":1,}',
    '{"a":01}',
    '{"a":.5}',
    '{"a":+1}',
    '{"a":+INF}',
    '{"a":-INF}',
    '{"a":+Infinity}',
    '{"a":nan}',
    '{"a":"raw\ttab"}',
    '{"a":"\\x"}',
    '{"a":1} x',
    '{"a":1}}',
    '{"a":1}]',
    '{"a":1},0]',
    '{"a":1},[0]]',
    '{"a":1},{"a":2}',
    '{"a":1}{"a":2}',
    '{"a":1} // note',
    '{"a":1,"_seal":0} }',
    '[{"a":1}',
    '{"skipped":"\\x","b":[01]}',
    '\ufeff{"a":1}',
]

_WRAPPED = b64('{"long":"' + "x" * 200 + '"}')
RAW_PAYLOADS = [
    None,
    "e",
    "e30",
    "e30\n",
    "e3!0=",
    "e30=\n",
    "e30====",
    "=e30=",
    "e3=0=",
    "e30=é",
    "====",
    "//4=",
    b64(b'{"a":"\xed\xa0\x80"}'),
    b64('{"a":"ñ"}'.encode("latin-1")),
    _WRAPPED[:76] + "\r\n" + _WRAPPED[76:],
]

PAYLOADS = [*map(b64, JSON_OBJECTS + NON_OBJECT_JSON + INVALID_JSON), *RAW_PAYLOADS]


def random_value(rng: random.Random, depth: int = 0):
    scalars = [
        None,
        True,
        0,
        -7,
        2**70,
        599.0,
        1e-9,
        1e300,
        float("nan"),
        float("-inf"),
    ]
    strings = ["", "NaN", 'q"\\', "a\nb", "ñ😀", "}],", "12.5"]
    type_selector = rng.random()
    if depth > 3 or type_selector < 0.6:
        return rng.choice(scalars + strings)
    if type_selector < 0.8:
        return [random_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    return random_object(rng, depth + 1)


def random_object(rng: random.Random, depth: int = 0) -> dict:
    keys = [
        "laptop_ID",
        "Company",
        "OpSys",
        "Price_euros",
        "processed_at",
        "a",
        "a.a",
        "",
        "ñ",
    ]
    return {key: random_value(rng, depth) for key in rng.sample(keys, rng.randrange(6))}


def random_json_texts(count: int, seed: int) -> list[str]:
    """Generate JSON object strings with varied formatting, corrupting about half at a single position."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        text = json.dumps(
            random_object(rng), ensure_ascii=False, indent=rng.choice([None, None, 1])
        )
        if rng.random() < 0.5:
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 0e-x'])
                + text[pos + rng.randrange(2) :]
            )
        texts.append(text)
    return texts
