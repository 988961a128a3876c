"""Decompress file content based on the file extension."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import tarfile
import zipfile
from functools import partial

from tapeloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_DECOMPRESSORS = {
    ".bz2": bz2.decompress,
    ".gz": gzip.decompress,
    ".xz": partial(lzma.decompress, format=lzma.FORMAT_XZ),
}


def decompress_file(content: bytes, file_name: str) -> bytes:
    """Extract the single file in a ``.zip`` or ``.tar`` archive, or decompress a ``.bz2``, ``.gz`` or ``.xz`` file.

    Tar archives may also be compressed. Extensions are case-insensitive, and content with any other extension
    is returned unchanged. Compressed data is read in full, so a truncated file raises an error.
    """
    file_name = file_name.lower()
    if file_name.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            [member] = (member for member in archive.infolist() if not member.is_dir())
            return archive.read(member)
    for extension, decompress in _DECOMPRESSORS.items():
        if file_name.endswith(extension):
            file_name = file_name.removesuffix(extension)
            content = decompress(content)
            break
    if file_name.endswith(".tar"):
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:") as archive:
            [member] = (member for member in archive if member.isfile())
            return archive.extractfile(member).read()
    return content
