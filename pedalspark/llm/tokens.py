"""Tokenizer files as fast encoders for Python workers.

A byte-level BPE file of the ``tokenizers`` library whose merges are listed in the order of their
ids gives the same ids in ``tiktoken``, several times faster; such files are loaded there. Every
other file stays with its own library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

#: How byte-level BPE files split a text into words before merging.
WORD_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

#: A place where no token reaches across: behind a Latin letter or digit, before a single space.
SAFE_CUT = re.compile(r"[A-Za-z0-9](?= [A-Za-z0-9])")


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _tiktoken_encoder(spec: dict):
    """The same encoding in tiktoken, or None where the file asks for anything else."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not any(spec.get(k) for k in ("normalizer", "truncation", "padding"))
        and not any(
            model.get(k)
            for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        )
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", [])
        )
    )
    if not plain:
        return None
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    vocab = {k: v for k, v in model["vocab"].items() if k not in added}
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    order = [vocab.get(m, -1) for m in joined]
    if order != sorted(set(order)) or len(order) + 256 != len(vocab):
        return None
    import tiktoken

    byte_of = _byte_alphabet()
    ranks = {bytes(byte_of[c] for c in k): v for k, v in vocab.items()}
    return tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to token ids, without begin, end or other added tokens.

    ``.json`` files follow ``tokenizers`` (special strings inside a text become their special
    token, the library's default), ``.model`` files follow ``sentencepiece``. Loaded once per
    Python worker.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: model.encode(texts, num_threads=1)
    with open(path, encoding="utf-8") as file:
        encoding = _tiktoken_encoder(json.load(file))
    if encoding is not None:
        return lambda texts: [encoding.encode(t, allowed_special="all") for t in texts]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def split_long(text: str, size: int, drop_space: bool = False) -> list[str]:
    """``text`` in pieces of about ``size`` characters that encode to the ids of the whole.

    Cuts lie only where no token can reach across; a stretch without such a place stays whole.
    ``drop_space`` leaves out the space at a cut, for encoders that put one before every text.
    """
    pieces, start = [], 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        pieces.append(text[start : cut.end()])
        start = cut.end() + drop_space
    pieces.append(text[start:])
    return pieces
