"""Edge-case rows added to the sample tables. All of them are synthetic test data."""

import math
from datetime import datetime

from tests.support import Tables

NOON = datetime(2024, 3, 10, 12)
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

# Deliberately malformed CSV lines, mixed with valid ones that only look malformed.
PATIENT_LINES = [
    '"Ames, ""Al""", 98.6 ,t,MALE,O,SEVERE\r',
    '" padded ","+1e2","false","male",NA,""',
    'in"side,-0.5E-1,F,FEMALE,AB,MODERATE',
    ' "leading space",98,T,MALE,A,MILD',
    '"never closed,98,T,MALE,A,MILD',
    '"goes on" ,98,T,MALE,A,MILD',
    "Bo,1e999,T,MALE,A,MILD",
    "Bo,.5,T,MALE,A,MILD",
    "Bo,5.,T,MALE,A,MILD",
    "Bo,NaN,T,MALE,A,MILD",
    "Bo,٩٨,T,MALE,A,MILD",
    "Bo,98,yes,MALE,A,MILD",
    "Bo,98\t,T,MALE,A,MILD",
    "Bo,98,T,MALE,A,MILD,",
    "Bo,98,T,MALE,A,MILD\r\r",
    '"' + 'x""' * 20_000 + '",98,T,MALE,A,MILD',
    ",,,,,",
    '"',
    "",
]
DATES = [
    "2016-02-29",
    "2020-7-3",
    "2020-07-04",
    "2023-07-03",
    "2023-07-04",
    "2019-02-29",
    "2/30/2016",
    "13/1/2016",
    " NOVEMBER 3 2016 ",
    "nov 23, 2016",
    "Sept 23, 2016",
    "3 may 2016",
    "23 Smarch 2016",
    "1.1.68",
    "1.1.69",
    "23.11.2016",
    "2016-11-23\n",
    "2016-11",
    "",
    None,
]
# Synthetic message bodies.
MESSAGE_BODIES = [
    None,
    "",
    "1234 !!! 🙂",
    "the a to",
    "FREE free Café CAFÉ naïve 你好",
    "prize " * 3000,
]
ITEM_LISTS = [
    None,
    "",
    " , ,",
    "berries, berries ,Berries,,bérries",
    '"honey,olives"',
    "\thoney",
]
NAMES = [
    None,
    "",
    "Oz, the Countess. X",
    "Oz, mr. X",
    "Oz, Jr, Mme. X",
    "Émile, Dr. X",
    "𝒜, Col. X",
]


def write_with_edge_cases(source: Tables, target: Tables) -> None:
    """Copy the tables, adding nulls, ties, extreme values and many duplicates of one row."""

    def append_rows(
        table_name: str, overrides: list[dict], duplicate_keys: bool = False
    ) -> None:
        rows = source.rows(table_name)
        key_col = next(iter(rows[0]))
        n_duplicates = len(rows) // 2
        template = next(row for row in rows[1:] if None not in row.values())
        overrides = overrides + [{}] * (0 if duplicate_keys else n_duplicates)
        new_rows = [
            template | {key_col: -7 * i - 1} | override
            for i, override in enumerate(overrides)
        ]
        target.write(
            table_name,
            new_rows + rows + [template] * (n_duplicates if duplicate_keys else 0),
        )

    def make_overrides(**column_values: list) -> list[dict]:
        return [
            {column: value}
            for column in column_values
            for value in column_values[column]
        ]

    def make_line_rows(
        folder: str, raw_lines: list[str], first_line_no: int
    ) -> list[dict]:
        location = {"folder": folder, "file_name": "odd.csv"}
        return [
            location | {"line_no": n, "raw_line": line}
            for n, line in enumerate(raw_lines, first_line_no)
        ]

    append_rows(
        "csv_lines",
        make_line_rows("patients", PATIENT_LINES, 2)
        + make_line_rows("strays", ['"Two  Words", NA,c', "T,1,", "f,x,NA", "1,2"], 1)
        + make_line_rows("headless", ["1,2"], 2)
        + make_line_rows("header_only", ["a,b"], 1),
    )
    append_rows(
        "biopsies", make_overrides(diagnosis=[None, "b"], area_mean=NON_FINITE_VALUES)
    )
    append_rows(
        "loans",
        make_overrides(
            defaulted=[None, "YES"], job=[None, "", 'a "b", c\n', "Zz"], age=[45]
        ),
    )
    append_rows(
        "policies",
        make_overrides(
            expenses=[*NON_FINITE_VALUES, -1.0], geo_area=["Urban ", None], churn=[2]
        ),
    )
    append_rows("glyphs", make_overrides(letter=[None], f01=[None]))
    append_rows(
        "teen_profiles",
        make_overrides(
            age=[*NON_FINITE_VALUES, 13, 20, 20.01], gradyear=[None], gender=[""]
        ),
    )
    append_rows(
        "passengers",
        make_overrides(
            full_name=NAMES,
            age=[*NON_FINITE_VALUES, 18, 65],
            survived=[None, 2],
            sex=[None, "Female"],
        )
        + make_overrides(
            fare=[*NON_FINITE_VALUES, -1, -0.0, 0, 15, 31, 550],
            cabin=[""],
            pclass=[None],
        )
        + [{"sex": "female", "full_name": name} for name in [*NAMES, "～"]],
    )
    append_rows(
        "used_cars",
        make_overrides(first_registered=DATES, model=[None, "Solo"], color=[None]),
        True,
    )
    append_rows(
        "grocery_baskets",
        make_overrides(item_list=ITEM_LISTS, store_id=[None, 1], sold_at=[None]),
        True,
    )
    append_rows(
        "filter_scores",
        make_overrides(
            prob_spam=[*NON_FINITE_VALUES, 0, 1, 0.395, 0.405, 0.605, 0.615],
            scored_at=[None],
        )
        + [{"model": "one_class", "scored_at": NOON}],
        True,
    )
    high_id_rows = [
        {"message_id": 2**40 + i, "body": body} for i, body in enumerate(MESSAGE_BODIES)
    ]
    unlabelled_rows = [{"sms_type": None, "body": body} for body in MESSAGE_BODIES]
    append_rows(
        "sms_messages",
        make_overrides(body=MESSAGE_BODIES, sms_type=["SPAM"])
        + high_id_rows
        + unlabelled_rows,
        True,
    )
    invalid_embeddings = [[1.0] * 299, [math.nan] * 300, [None] + [1.0] * 299, []]
    lexicon_rows = [
        {"word": f"broken{'x' * n}", "is_stop": False, "embedding": e}
        for n, e in enumerate(invalid_embeddings)
    ]
    target.write("lexicon", source.rows("lexicon") + lexicon_rows)
