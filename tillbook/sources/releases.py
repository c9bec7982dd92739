"""Atomic publishing of multiple datasets.

Each release is written to its own directory and committed with a completion marker. Nothing is renamed or deleted,
so this is also safe on object stores and for readers still using an older release. Expire old releases with the
store's own retention rules.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from tillbook.sources.files import child, escape_glob, matching, touch
from tillbook.sources.outputs import Output

COMPLETE_MARKER = "_COMPLETE"
_RELEASE_NAME = re.compile(r"release-(\d+)-[0-9a-f]+$")


@contextmanager
def new_release(output: Output) -> Iterator[Output]:
    """Yield a new release directory, which becomes the current release only if the block succeeds."""
    name_matches = map(
        _RELEASE_NAME.search,
        matching(output.spark, child(escape_glob(output.location), "release-*")),
    )
    release_number = 1 + max(
        (int(match[1]) for match in name_matches if match), default=0
    )
    release = output.folder(f"release-{release_number:08d}-{uuid.uuid4().hex[:8]}")
    yield release
    touch(output.spark, child(release.location, COMPLETE_MARKER))


def current_release(output: Output) -> Output:
    """Return the latest committed release."""
    markers = matching(
        output.spark, child(escape_glob(output.location), "release-*", COMPLETE_MARKER)
    )
    if not markers:
        raise FileNotFoundError(f"nothing has been published in {output.location}")
    return Output(output.spark, max(markers).removesuffix(f"/{COMPLETE_MARKER}"))
