"""The live table of positions over a stream of files. All vehicles and readings are made up."""

import os
import random

from reviewlake.streaming import directory as sd

FILES = {"late": "v1,2024-01-01 08:00:00,1,1\nv2,2024-03-01 09:00:00,5,5\n", "new": "v1,2024-01-09 08:00:00,2,2\nno reading\n",
         "tie": "v1,2024-01-09 08:00:00,2,3\r\nv1,2024-01-9 08:00:00,1,9", "_x/more": "v3,2024-01-01 00:00:00,0,0\n"}
LATEST = [("v1", "2024-01-09 08:00:00", 2.0, 3.0), ("v2", "2024-03-01 09:00:00", 5.0, 5.0), ("v3", "2024-01-01 00:00:00", 0.0, 0.0)]


def _replay_last(checkpoint) -> None:
    commits = checkpoint / "commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def test_order_and_replays_do_not_matter(spark, tmp_path):
    for seed in (1, 2):
        root = tmp_path / str(seed)
        names = list(FILES)
        random.Random(seed).shuffle(names)
        for i, name in enumerate(names):
            path = root / "in" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(FILES[name], newline="")
            if i % 2:
                sd.start_positions(spark, str(root / "in"), str(root / "table"), str(root / "log"),
                                   {"availableNow": True}).awaitTermination()
        _replay_last(root / "log")
        sd.start_positions(spark, str(root / "in"), str(root / "table"), str(root / "log"),
                           {"availableNow": True}).awaitTermination()
        assert sorted(tuple(r) for r in sd.read_positions(spark, str(root / "table")).collect()) == LATEST
