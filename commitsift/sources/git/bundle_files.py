"""Update a repository from a bundle file without the subprocesses that ``git fetch`` spawns.

For a typical history, spawning them takes longer than storing and verifying the objects.
"""

import os
import re
from typing import BinaryIO

from commitsift.sources.git import commands
from commitsift.sources.git.commands import GitError

_SIGNATURE = b"# v2 git bundle\n"
# Git can also fetch from other bundle versions and from gitfiles that point to a repository.
_FETCHABLE_PREFIXES = (b"# v", b"gitdir: ")
_REF_LINE_REGEX = re.compile(rb"([0-9a-f]{40}) (HEAD|refs/.+)\n")
_MAX_LINE_BYTES = 4096
_CORRUPT_PACK_REGEX = re.compile("early EOF|pack has bad object|pack is corrupted")


def _read_head_hash(bundle: BinaryIO) -> str | None:
    """Read the bundle header up to the packfile and return the HEAD hash.

    Returns None unless it is a v2 header that lists only refs and has exactly one HEAD.
    """
    signature = bundle.read(len(_SIGNATURE))
    heads = set()
    if not signature.startswith(_FETCHABLE_PREFIXES):
        raise GitError("the file is not a bundle")
    while ref_match := _REF_LINE_REGEX.fullmatch(
        line := bundle.readline(_MAX_LINE_BYTES)
    ):
        if ref_match[2] == b"HEAD":
            heads.add(ref_match[1].decode())
    return (
        heads.pop()
        if signature == _SIGNATURE and line == b"\n" and len(heads) == 1
        else None
    )


def _store_pack(bundle: BinaryIO, repository: str, timeout: float) -> None:
    """Store the packfile, verifying objects and connectivity in the same pass, as a clone does."""
    # The buffered reader has read ahead, and git reads from the file descriptor's offset.
    os.lseek(bundle.fileno(), bundle.tell(), os.SEEK_SET)
    options = ["--stdin", "--threads=1", "--check-self-contained-and-connected"]
    commands.run(repository, "index-pack", *options, source=bundle, timeout=timeout)


def _update_ref(repository: str, ref: str, commit_hash: str) -> None:
    """Point ``ref`` at a commit. The verify transaction fails if the hash names a tag object."""
    update_txn = ["start", f"update {ref} {commit_hash}^{{commit}}", "commit"]
    verify_txn = ["start", f"verify {ref} {commit_hash}", "commit"]
    commands.run(repository, "update-ref", "--stdin", lines=update_txn + verify_txn)


def load(
    path: str, repository: str, ref: str, old_head: str | None, timeout: float
) -> str | None:
    """Import a self-contained bundle and update ``ref`` from ``old_head`` to the bundle's HEAD.

    Returns the HEAD hash, or None for other sources that ``git fetch`` may be able to read, such as
    a directory or a partial bundle. Raises :class:`GitError` if a fetch would certainly fail too.
    """
    if not any(map(os.path.exists, (path, f"{path.rstrip('/')}.git"))):
        raise GitError("there is nothing at this path")
    if not (os.path.isfile(path) and os.access(path, os.R_OK)):
        return None
    with open(path, "rb") as bundle:
        if (head := _read_head_hash(bundle)) is None:
            return None
        try:
            _store_pack(bundle, repository, timeout)
            if head != old_head:
                _update_ref(repository, ref, head)
        except GitError as error:
            if _CORRUPT_PACK_REGEX.search(str(error)):
                raise
            return None
    return head
