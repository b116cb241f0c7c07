"""The library never deletes: no overwrite-mode writes and no file removal calls in its source."""

from pathlib import Path

import headroom

FORBIDDEN = ('mode("overwrite")', "mode('overwrite')", "shutil.rmtree", "os.remove", "os.unlink", ".delete(")


def test_no_deleting_calls():
    root = Path(headroom.__file__).parent
    offenders = [
        f"{path.relative_to(root)}: {word}"
        for path in root.rglob("*.py")
        for word in FORBIDDEN
        if word in path.read_text()
    ]
    assert not offenders, offenders
