"""Small input tables that cover edge cases. All values, including the corrupted text, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = math.nan
EDGE_CASE_RATE = 0.08
CSV_HEADER = "Brand,Model,Year,Mileage (km),Fuel type,Engine capacity (CC),Transmission,Price (M)"

_VEHICLE_FIELDS = [
    ("brand", pa.string()),
    ("model", pa.string()),
    ("model_year", pa.int32()),
    ("mileage_km", pa.float64()),
    ("fuel_type", pa.string()),
    ("engine_cc", pa.float64()),
    ("transmission", pa.string()),
]
LISTING_ARROW_SCHEMA = pa.schema(
    [("listing_id", pa.int64()), *_VEHICLE_FIELDS, ("price_m", pa.float64())]
)
REQUEST_ARROW_SCHEMA = pa.schema(
    [("request_id", pa.int64()), ("requested_at", pa.timestamp("us")), *_VEHICLE_FIELDS]
)
REQUEST_ARROW_SCHEMA = REQUEST_ARROW_SCHEMA.set(4, pa.field("model_year", pa.float64()))
LINES_SCHEMA = pa.schema(
    [("file_id", pa.int64()), ("line_no", pa.int32()), ("line_text", pa.string())]
)
ADS_SCHEMA = pa.schema(
    [
        ("ad_id", pa.int64()),
        ("model_year", pa.int32()),
        ("mileage_km", pa.float64()),
        ("brand_tier", pa.int32()),
        ("always_one", pa.int32()),
        ("never_filled", pa.float64()),
        ("price_lkr", pa.float64()),
    ]
)

# Each entry is (brand spellings, model spellings, listing count). The data is skewed: one pair has over a
# third of the rows, and others fall on either side of the rare-pair thresholds.
_BRAND_MODEL_VARIANTS = [
    (
        ["Alba", "ALBA", " alba\t", "\N{NO-BREAK SPACE}Alba\N{IDEOGRAPHIC SPACE}"],
        ["qz-k 4wd", "QZ-K 4WD "],
        150,
    ),
    (["Alba"], ["l'étoile", "L'ÉTOILE"], 40),
    (["Alba"], ["l'e\N{COMBINING ACUTE ACCENT}toile"], 10),
    (["ŽERO", "žero"], ["qz-k 4wd"], 50),
    (["ветер", "ВЕТЕР"], ["j415kwi", "J415KWI"], 30),
    (["Alba\N{ZERO WIDTH SPACE}"], ["two  spaces"], 9),
    ([None, "NAN", "nan "], [None], 20),
    (["", " \t"], ["n/a", "N/A"], 12),
    (["Borun"], ["ad copy, " * 400], 4),
    (["Borun"], ["特装"], 3),
    (["Borun"], ["\N{AUTOMOBILE}"], 1),
    (["Borun"], ["\N{FULLWIDTH DIGIT ONE}"], 1),
]
_FUEL_TYPES = ["Petrol", "petrol", "DIESEL", "Hybrid ", "CNG", None, ""]
_TRANSMISSION_TYPES = ["Automatic", "manual", " TIPTRONIC", "-", None]


def generate_listing_rows(
    growth: int = 1, odd_prices: float = EDGE_CASE_RATE
) -> list[tuple]:
    """Generate listings. ``growth`` scales up common pairs, and ``odd_prices`` is the fraction of edge-case prices."""
    rng = random.Random(7)
    rows = []
    for price_tier, (brands, models, count) in enumerate(_BRAND_MODEL_VARIANTS):
        for _ in range(count * growth if count > 10 else count):
            year = rng.randint(2000, 2025)
            engine_cc = rng.choice([660.0, 1000.0, 1500.0, 2400.0])
            price = round(
                (3 + 2 * price_tier + 0.5 * (year - 2000) + engine_cc / 400)
                * rng.uniform(0.9, 1.1),
                2,
            )
            rows.append(
                (
                    rng.choice(brands),
                    rng.choice(models),
                    _maybe_inject_edge_case(rng, year, [None, 18, 20150]),
                    _maybe_inject_edge_case(
                        rng,
                        float(rng.randrange(0, 300_000, 500)),
                        [None, NAN, -1.0, 999_999.0],
                    ),
                    rng.choice(_FUEL_TYPES),
                    _maybe_inject_edge_case(rng, engine_cc, [None, NAN, 1.5]),
                    rng.choice(_TRANSMISSION_TYPES),
                    _maybe_inject_edge_case(
                        rng, price, [None, NAN, 0.0, -0.5, 2.675, 0.125], odd_prices
                    ),
                )
            )
    rows += rows[:5]
    listing_ids = rng.sample(range(1, 5000), len(rows) - 2) + [-3, 2**62]
    return rng.sample(
        [(listing_id, *row) for listing_id, row in zip(listing_ids, rows)], len(rows)
    )


def generate_request_rows() -> list[tuple]:
    rng = random.Random(8)
    month_boundaries = [
        datetime(2026, month, 1) + timedelta(microseconds=offset)
        for month in (1, 2)
        for offset in (-1, 0)
    ]
    years = [
        1949.9,
        1950.0,
        2018.75,
        2026.9,
        2027.0,
        2028.0,
        -2018.5,
        -0.5,
        2.0**31 - 0.5,
        2.0**31,
        1e300,
        NAN,
        None,
    ]
    unseen_pairs = [(["Unheard"], ["qz-k 4wd"], 0), (["žero"], ["特装"], 0)]
    rows = []
    for i in range(120):
        brands, models, _ = rng.choice(
            [*_BRAND_MODEL_VARIANTS, *_BRAND_MODEL_VARIANTS[:1] * 8, *unseen_pairs]
        )
        rows.append(
            (
                7_000_000_000_000 + i,
                rng.choice(
                    [
                        *month_boundaries,
                        datetime(2025, 11, 5, 12),
                        datetime(2026, 2, 20, 23, 59),
                    ]
                ),
                rng.choice(brands),
                rng.choice(models),
                (
                    years[i % len(years)]
                    if i < 3 * len(years)
                    else float(rng.randint(2000, 2025))
                ),
                rng.choice([0.0, 50_000.0, 50_000.0, 120_000.0, 2e6, -0.01, NAN, None]),
                rng.choice([*_FUEL_TYPES, "electric"]),
                rng.choice([50.0, 1000.0, 1500.0, 1500.0, 2400.0, 49.99, NAN, None]),
                rng.choice([*_TRANSMISSION_TYPES, "Cvt"]),
            )
        )
    return rows + rows[:10] + rows[:1] * 40


def generate_line_rows() -> list[tuple]:
    lines_by_file = {
        1: [
            CSV_HEADER,
            "alba,qz-k 4wd,2018,50000,petrol,1500,automatic,10.0",
            '" ALBA ","a ""quoted"", name",2018.9, 1500 ,N/A,+7,n/a ,1e1',
            'Borun,特装,-2018.5,"1,500",,15d,NULL,.5',
            "Borun,back\\slash,3000000000,1500cc,None, ,-,5.",
            'Borun,mid"quote,\N{FULLWIDTH DIGIT TWO},1e999,"",Infinity,"NA",0x10',
            "short,record",
            " ",
            "",
            None,
            "a,b,1,2,c,3,d,4,",
            'a,"never closed,1',
            'a,"closed"early,1',
            'a,"doubled""',
            CSV_HEADER,
            'Borun,"' + 'long, ""long"" ' * 2000 + '",2020',
        ],
        2: [
            '\N{BYTE ORDER MARK}"Price (M)",Notes,Brand,Brand,Year',
            "7,anything,first,second,2001",
            ",,,,2002",
            "x",
        ],
        3: [None, "no,header", 'no,"header'],
        4: ['"Brand,Model', "broken,header"],
        5: ["", "empty,header"],
        6: [CSV_HEADER],
        7: ["brand, Model", "wrong,names"],
        8: ["Brand,Model", *["Novel,pair"] * 4],
    }
    rows = [
        (file_id, line_no, text)
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines)
    ]
    rows.append((9, 5, "header,lost"))
    return random.Random(9).sample(rows + rows[:20], len(rows) + 20)


def generate_ad_rows(
    count: int = 200, odd_prices: float = EDGE_CASE_RATE
) -> list[tuple]:
    rng = random.Random(10)
    rows = []
    for i in range(count):
        year = rng.randint(2000, 2025)
        tier = rng.randint(0, 3)
        price = float(
            (year - 1995) * (tier + 1) * 200_000 + rng.randrange(0, 500_000, 1000)
        )
        mileage = _maybe_inject_edge_case(
            rng, float(rng.randrange(200_000)), [None, NAN]
        )
        year = _maybe_inject_edge_case(rng, year, [None])
        features = year, mileage, tier, 1, rng.choice([None, NAN])
        rows.append(
            (
                3 * i,
                *features,
                _maybe_inject_edge_case(rng, price, [None, NAN, 0.0], odd_prices),
            )
        )
    return rows


def write_rows(rows: list[tuple], schema: pa.Schema, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_tables(output_dir: Path) -> None:
    write_rows(
        generate_listing_rows(),
        LISTING_ARROW_SCHEMA,
        output_dir / "car_listings.parquet",
    )
    write_rows(
        generate_request_rows(),
        REQUEST_ARROW_SCHEMA,
        output_dir / "quote_requests.parquet",
    )
    write_rows(generate_line_rows(), LINES_SCHEMA, output_dir / "listing_lines.parquet")
    write_rows(generate_ad_rows(), ADS_SCHEMA, output_dir / "numeric_ads.parquet")
    write_models(output_dir)


def write_training_tables(output_dir: Path) -> None:
    """Write tables with the same feature edge cases, but enough rows and valid prices to measure model accuracy."""
    listings = generate_listing_rows(growth=5, odd_prices=0.01)
    csv_lines = [
        ",".join("" if value is None else f'"{value}"' for value in listing[1:])
        for listing in listings
    ]
    line_rows = [
        (10, line_no, text) for line_no, text in enumerate([CSV_HEADER, *csv_lines])
    ]
    write_rows(listings, LISTING_ARROW_SCHEMA, output_dir / "car_listings.parquet")
    write_rows(
        generate_request_rows(),
        REQUEST_ARROW_SCHEMA,
        output_dir / "quote_requests.parquet",
    )
    write_rows(
        generate_line_rows() + line_rows,
        LINES_SCHEMA,
        output_dir / "listing_lines.parquet",
    )
    write_rows(
        generate_ad_rows(count=800, odd_prices=0.01),
        ADS_SCHEMA,
        output_dir / "numeric_ads.parquet",
    )
    write_models(output_dir)


def write_models(output_dir: Path) -> None:
    """Write three random ensembles with single-leaf trees, unbalanced trees and repeated features on a path."""
    split_candidates = {
        "brand": ["Alba", "Žero", "Nan", "", "Borun"],
        "model": ["Qz-K 4Wd", "L'Étoile", "Nan", "J415Kwi"],
        "fuel_type": ["Petrol", "Diesel", "Nan"],
        "transmission": ["Automatic", "Manual", "-"],
        "model_year": [2005.0, 2012.0, 2018.0],
        "mileage_km": [0.0, 50_000.0, 150_000.0],
        "engine_cc": [1000.0, 1500.0],
        "seat_count": [4.0],
        "brand_tier": [0.0, 1.0, 2.0],
    }
    models = [
        (
            "current",
            "boosted",
            "price_m",
            14.0,
            0.25,
            [name for name, _ in _VEHICLE_FIELDS],
        ),
        (
            "previous",
            "boosted",
            "price_m",
            12.0,
            0.25,
            ["model_year", "brand", "seat_count", "engine_cc"],
        ),
        ("forest", "forest", "price_lkr", 8e6, 1.0, ADS_SCHEMA.names[1:-1]),
    ]
    rng, nodes = random.Random(11), []

    def build_subtree(
        model_name: str, features: list[str], tree_no: int, node_no: int
    ) -> int:
        if tree_no == 3 or node_no >= 16 or (node_no > 1 and rng.random() < 0.2):
            node_fields = ("leaf", "", 0.0, [], rng.randint(-2048, 2048) / 1024)
            cover = rng.randint(1, 50)
        else:
            feature = rng.choice(
                [feature for feature in features if feature in split_candidates]
            )
            if isinstance(split_candidates[feature][0], str):
                node_fields = (
                    "category",
                    feature,
                    0.0,
                    rng.sample(split_candidates[feature], 2),
                    0.0,
                )
            else:
                node_fields = (
                    "number",
                    feature,
                    rng.choice(split_candidates[feature]),
                    [],
                    0.0,
                )
            cover = sum(
                build_subtree(model_name, features, tree_no, 2 * node_no + side)
                for side in (0, 1)
            )
        nodes.append((model_name, tree_no, node_no, *node_fields, cover))
        return cover

    for model_name, *_, features in models:
        for tree_no in range(8):
            build_subtree(model_name, features, tree_no, 1)

    string_type = pa.string()
    double_type = pa.float64()
    string_list_type = pa.list_(pa.string())
    model_columns = (
        "model_name model_family target_column bias learning_rate features".split()
    )
    node_columns = "model_name tree_no node_no node_kind feature threshold left_values leaf_value cover".split()
    model_types = [
        string_type,
        string_type,
        string_type,
        double_type,
        double_type,
        string_list_type,
    ]
    node_types = [
        string_type,
        pa.int32(),
        pa.int32(),
        string_type,
        string_type,
        double_type,
        string_list_type,
        double_type,
        pa.int64(),
    ]
    write_rows(
        models,
        pa.schema(zip(model_columns, model_types)),
        output_dir / "saved_models.parquet",
    )
    write_rows(
        nodes,
        pa.schema(zip(node_columns, node_types)),
        output_dir / "model_nodes.parquet",
    )


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: list, rate: float = EDGE_CASE_RATE
):
    return rng.choice(edge_cases) if rng.random() < rate else value
