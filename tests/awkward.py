"""Small random tables with many ties, duplicates, nulls and NaNs. All values are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from tests.helpers import NAN

HOT_OWNER, HOT_CID = 7, "18446744073709551615"

_OWNERS = [HOT_OWNER] * 4 + [-3, 0, 1, 2, 5, 2**62]
_CIDS = [HOT_CID] * 12 + [
    "",
    "0",
    "007",
    "7",
    "12",
    "12&hl",
    "12 ",
    "x9",
    "1\n",
    "9" * 25,
]
_CIDS += [str(number) for number in range(100, 130)]
_TYPES = ["saved"] * 4 + ["favourite", "wishlist"] * 2 + ["Saved", "visited", ""]
_NAMES = [
    None,
    "",
    " ",
    "NULL",
    "Café",
    "CAFÉ ",
    "Cafe\u0301",
    'a,"b"\\\n',
    "\uffee",
    "🌿" * 31,
]
_LATITUDES = [None] * 6 + [
    NAN,
    0.0,
    -0.0,
    10.0,
    10.0,
    10.0005,
    10.02,
    20.0,
    -90.0,
    95.0,
]
_LONGITUDES = [None] * 4 + [NAN, 0.0, 10.0, 20.0, 20.0, 20.0008, 180.0, -180.0, 400.0]
_NEW_YEAR_2024 = 1_704_067_200_000
_TIMES = [
    -5,
    *(_NEW_YEAR_2024 + days * 86_400_000 for days in (-600, -365, -9, 0, 0, 45, 500)),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables except ``member_files``, enforcing only key and not-null constraints."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value, null_rate=0.01):
        return None if rng.random() < null_rate else value

    def choose_non_null(values):
        return choice([value for value in values if value is not None])

    archives = [
        (3 * i - 20, choice(_OWNERS), "path", f"hash{i}", choice(_TIMES))
        for i in range(70)
    ]

    def make_place(archive):
        archive_id, owner_id, _, _, created_at = archive
        if rng.random() < 0.05:
            owner_id = choice(_OWNERS)
            created_at = choice(_TIMES) - 1
        coordinates = (choice(_LATITUDES), choice(_LONGITUDES))
        return (
            owner_id,
            choice(_CIDS),
            choice(_TYPES),
            choice(_NAMES),
            *coordinates,
            created_at,
            archive_id,
        )

    def make_published_place():
        coordinates = (choose_non_null(_LATITUDES), choose_non_null(_LONGITUDES))
        return (
            choice(_OWNERS),
            choice(_CIDS),
            choice(_TYPES),
            choose_non_null(_NAMES),
            *coordinates,
        )

    def make_batch(rows, num_required_cols, null_rate):
        batch_rows = [
            (
                seq * 5,
                *row[:num_required_cols],
                *(maybe_null(value, null_rate) for value in row[num_required_cols:]),
            )
            for seq, row in enumerate(rows, start=-10)
        ]
        batch_rows += rng.sample(batch_rows, 10)
        return rng.sample(batch_rows, len(batch_rows))

    def make_coordinate_entry():
        return (
            choice(_CIDS),
            choose_non_null(_LONGITUDES),
            choose_non_null(_LATITUDES),
        )

    def make_archive_file(file_id):
        timestamp = choice(
            ["20251001T120000Z", "20251008T120000Z", "20250230T120000Z", "latest"]
        )
        offset = timedelta(
            hours=choice([-13, 0, 0, 12, 36]), microseconds=choice([-1, 0, 1])
        )
        arrived_at = datetime(2025, 10, 8, 12, tzinfo=UTC) + offset
        return (
            file_id,
            choice(_OWNERS),
            f"takeout-{timestamp}.zip",
            arrived_at,
            b"x" * rng.randrange(9),
        )

    history = [make_place(choice(archives[:55])) for _ in range(900)]
    # Simulate skew: one owner exports so often that one of their places is a third of the history.
    hot_archives = [
        (
            1000 + i,
            HOT_OWNER,
            "path",
            f"frequent{i}",
            choice(_TIMES) + rng.randrange(12),
        )
        for i in range(200)
    ]
    for archive in rng.choices(hot_archives, k=550):
        owner_id, _, *values = make_place(archive)
        history.append((owner_id, HOT_CID, *values))
    return {
        "archives": archives[2:-2] + hot_archives,
        "extracted_places": list(
            {(*row[1:3], row[7]): row for row in history}.values()
        ),
        "valid_places": list(
            {
                row[:3]: row for row in (make_published_place() for _ in range(400))
            }.values()
        ),
        "scraped_coordinates": list(
            {
                row[0]: row for row in (make_coordinate_entry() for _ in range(25))
            }.values()
        ),
        "staged_places": make_batch(
            [make_place(choice(archives[45:])) for _ in range(300)], 1, 0.006
        ),
        "coordinate_entries": make_batch(
            [make_coordinate_entry() for _ in range(70)], 0, 0.1
        ),
        "manual_places": make_batch(
            [make_published_place() for _ in range(200)], 1, 0.05
        ),
        "archive_files": [make_archive_file(file_id) for file_id in range(-3, 30)],
    }
