"""Builders for test export files. All places, URLs and file corruption are synthetic."""

import io
import json
import os
import tarfile
import zipfile
from datetime import UTC, datetime
from pathlib import Path

SAVED_FILE = "Saved Places.json"
FAVOURITE_FILE = "Favourite places.csv"
WISHLIST_FILE = "Want to go.csv"
HEADER = "Title,Note,URL,Comment\n"
ARRIVED = datetime(2025, 11, 1, tzinfo=UTC)


def feature(cid, name="Spot", coordinates=(20.0, 10.0)) -> dict:
    url = f"http://maps.example.com/?cid={cid}"
    properties = {"google_maps_url": url, "location": {"name": name}}
    return {"geometry": {"coordinates": coordinates}, "properties": properties}


def geojson(*features) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def hex_url(cid: int) -> str:
    return f"https://maps.example.com/place/data=!1s0x1a:{cid:#x}"


def list_csv(*places: tuple[int, str]) -> str:
    return HEADER + "".join(f"{name},,{hex_url(cid)},\n" for cid, name in places)


def members(
    saved=geojson(), favourite=HEADER, wishlist=HEADER
) -> dict[str, str | bytes]:
    """Return archive entries keyed by path, omitting any list passed as ``None``."""
    lists = {SAVED_FILE: saved, FAVOURITE_FILE: favourite, WISHLIST_FILE: wishlist}
    return {f"Export/{name}": text for name, text in lists.items() if text is not None}


def build_zip(entries: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in entries.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def build_tar(entries: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, text in entries.items():
            entry = tarfile.TarInfo(name)
            entry.size = len(text.encode())
            archive.addfile(entry, io.BytesIO(text.encode()))
    return buffer.getvalue()


def write_files_in_order(folder: Path, files: dict[str, bytes]) -> str:
    """Write files in the given order with increasing modification times."""
    for mtime, (name, content) in enumerate(files.items(), start=1):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    return str(folder)


def takeout_file_name(day: int, suffix: str = ".zip") -> str:
    return f"takeout-202503{day:02d}T120000Z-001{suffix}"


def exported_at(day: int) -> int:
    return int(datetime(2025, 3, day, 12, tzinfo=UTC).timestamp()) * 1000


EDGE_CASE_GEOJSON = [
    geojson(),
    "\ufeff" + geojson(feature(1), feature(1, "Again", [0, 0])),
    geojson(feature("12&hl=en"), feature("")),
    geojson(feature(2**70, 'é"\\\n🌿', [1e-7, -89.123456789012345])),
    geojson(
        feature(3, None, []),
        feature(4, 5, [7]),
        feature(5, {"a": "b"}, [None, 2.5, 100]),
    ),
    geojson(None, 1, "text", [feature(6)], json.dumps(feature(6)), feature(7)),
    geojson({}, {"properties": 3}, feature(7)),
    geojson({"properties": {"google_maps_url": ["http://maps.example.com/?cid=1"]}}),
    geojson({"properties": {"google_maps_url": "", "location": {"name": "Spot"}}}),
    geojson(
        {
            "properties": {"google_maps_url": "http://maps.example.com/?CID=1"},
            "geometry": 4,
        }
    ),
    geojson(feature(8))
    .replace("maps.example", "maps\\u002eexample")
    .replace(",", " ,\r\n"),
    geojson(feature(8)).replace("http://", "a=b http://"),
    geojson(feature(8)).replace('"location"', '"location": 1, "location"'),
    geojson(feature(8, coordinates=[10**30, 1.5])),
    geojson(feature(9), feature(10, coordinates=[[1, 2], [3, 4]])),
    geojson(feature(10, coordinates=["1", "2"])),
    geojson(feature(10, coordinates=[1, "2"])),
    geojson(feature(10, coordinates=[1, 2, True])),
    geojson(feature(10, coordinates=None)),
    geojson(feature(10, coordinates=[float("nan"), 1])),
    geojson(feature(11))[:-1],
    geojson(feature(11)) + " x",
    geojson(feature(11)) + "]",
    geojson(feature(11)) + "," + geojson(),
    geojson(feature(11)) + ", null]} junk",
    geojson(feature(11)) + ', null], "x": [1',
    geojson(feature(11)) + ', {"seal": 0}]} junk',
    geojson(feature(11)) + '], "three": [{}, ' + geojson(feature(11)),
    geojson(json.dumps(feature(6)), feature(7)).replace(
        '"location"', '"location": 1, "location"'
    ),
    geojson(
        1, feature(12, "_"), feature(13, 5, [1e400, None]), feature(14, ["_x"])
    ).replace("Infinity", "1e400"),
    geojson(1, feature(10, coordinates=["Infinity", 1])),
    "[" + geojson(feature(11)) + "]",
    geojson(feature(11)).replace('"', "'"),
    '{"features": {}}',
    '{"features": null}',
    '{"Features": []}',
    "null",
    "",
]

EDGE_CASE_CSV = [
    "",
    "\n\r\n",
    HEADER,
    "\ufeff"
    + list_csv((255, "Spot"), (255, ""), (2**64 - 1, " sp "), (2**200 + 1, "x\\")),
    list_csv((1, "Spot"), (2, "SPOT")).replace("\n", "\r\n\r\n").rstrip(),
    HEADER + f'"a,""b""\r\n\nc","{"long note " * 30_000}",0x1:0x{"0" * 20}ff,5" nail\n',
    HEADER + f'Quotes,"{chr(34) * 40_000}",0x0:0x0,\n',
    HEADER + ',,,\n""\n \nshort\nthree,,0x1:0xa',
    HEADER
    + 'a,,0x1:0xFF,\nb,,0x1:0xff ,\nc,,"0x1:0xff\n",\nd,,0xA:0xff,\ne,,0x:0xff,\n',
    '\n"URL",Extra,"Title"\n0x1:0x2:0x3,x,Spots\n',
    "Note,URL\nn,0x1:0x10\n",
    "Title,url\nSpot,0x1:0x10\n",
    "cid,lat,lon,name\n1,1.5,-2e1,A\n2,.5,+7.,\n,1,1,B\n3,unknown, 1,C\n4,NaN,1d,D\n5\n",
    HEADER + '"open,,0x1:0x1,\n',
    HEADER + '"closed"then,,0x1:0x1,\n' + "fine,,0x1:0x2,\n",
    HEADER + "a,b,c,d,\n",
    "Title,URL,Title\n",
    'Title,"Title"\n',
]


def edge_case_member_files() -> list[tuple]:
    """Return ``member_files`` rows for all edge-case documents, with unusual names and archive IDs."""
    files = [(f"Maps/{SAVED_FILE}", text) for text in [*EDGE_CASE_GEOJSON, None]]
    files += [(f"Lists/{WISHLIST_FILE}", text) for text in [*EDGE_CASE_CSV, None]]
    files += [("Favourite places.pins.csv", text) for text in EDGE_CASE_CSV[-7:]]
    files += [
        (name, list_csv((77, "Routed")))
        for name in (
            "Want to go/Saved Places.csv",
            "Weekend.csv",
            "want to go.csv",
            "Want to go.CSV",
            "../_a:b%20+*[x]{y}/" + "é" * 300 + FAVOURITE_FILE,
            "",
        )
    ]
    return [(i - 2, i % 4, *file) for i, file in enumerate(files)]


def edge_case_archive_files() -> list[tuple]:
    """Return ``archive_files`` rows covering every kind of valid and invalid file."""
    saved = geojson(None, feature(1), feature(1, "Twice"), feature(2, None))
    entries = members(saved, list_csv((1, "F")))
    valid_zip = build_zip(entries)
    shadowed_entries = {f"Old {WISHLIST_FILE}": list_csv((5, "Old"))}
    shadowed_entries |= members(wishlist=list_csv((6, "New")))
    invalid_utf8 = list_csv((3, "?")).encode().replace(b"?,", b"\xff\xe2,")

    def corrupt(content: bytes) -> bytes:
        return content.replace(b"damaged", b"DAMAGED")

    files = [
        ("takeout-latest.zip", valid_zip),
        (takeout_file_name(2), valid_zip),
        (takeout_file_name(1), valid_zip),
        (
            f"{takeout_file_name(3, '')}/{takeout_file_name(4)}",
            build_zip(shadowed_entries),
        ),
        (f"takeout-20250230T120000Z/{takeout_file_name(4)}", build_zip(members())),
        (
            "_hidden/.a b:%+/" + "ü" * 200 + takeout_file_name(5),
            build_zip(members(geojson(feature(3)))),
        ),
        (takeout_file_name(6), build_zip(members(favourite=invalid_utf8))),
        (takeout_file_name(7, ".ZIP"), build_zip(members(geojson(feature(4))))),
        (takeout_file_name(8), build_zip(members(geojson(feature(4))))),
        (takeout_file_name(9, ".tgz"), build_tar(entries)),
        (takeout_file_name(9, ".tgz"), build_tar(entries)[:-4]),
        (takeout_file_name(9), b""),
        (takeout_file_name(9), valid_zip[:-30]),
        (
            takeout_file_name(9),
            corrupt(build_zip(members(favourite=None, wishlist="damaged"))),
        ),
        (takeout_file_name(9), corrupt(build_zip({**members(), "other": "damaged"}))),
        (takeout_file_name(9), build_zip(members("{", favourite=None, wishlist=None))),
        (
            takeout_file_name(9),
            build_zip(members(geojson(feature(9)), '"open', '"open')),
        ),
    ]
    return [
        (i - 1, i % 3, path, ARRIVED, content)
        for i, (path, content) in enumerate(files)
    ]
