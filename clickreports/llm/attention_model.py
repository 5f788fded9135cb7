"""A small causal self-attention language model over subword ids, in numpy.

The ids of a text are cut into blocks.  Each block is read in a window that also has the
block before it, so windows overlap while every id is scored once, with at least a whole
block of context.

Arrays that hold something of every block have the blocks last, so that one step of numpy goes
through many of them.

The model shares its trust between several guesses at the next id.  Attention over the
window tells which of the ids there comes again; other guesses come from how often each id
followed the last ids in the training corpus.  How much to trust each is learned; the
guesses and embeddings have no weights to fit, so a step of learning stays short.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

BLOCK = 8
#: Of an id's embedding.
WIDTH = 8
#: Ids after which the trust in each guess is learned apart; all others share it.
TRUSTED = 4096
#: Ids of a window that may come again.  Each is found by the id before it.
READ = 2 * BLOCK - 1
#: By frequency alone, by the last id, and by the last two.
GUESSES = 3
#: Taken from every count, and left to ids that have not followed the same last ids yet.
DISCOUNT = np.float32(0.75)
#: Places where counts are found at once, a prime number.  Keys whose place is taken have one
#: of some more places, another prime number, or are searched for among ``AttentionModel.others``.
PLACES = 2_097_143
MORE_PLACES = 524_287
#: Sets keys of one last id apart from those of two.
_ONE = 1 << 48
#: Larger than every key.
_LAST = np.iinfo(np.int64).max
#: Tells a row of no key.
_NO_KEY = np.iinfo(np.uint32).max


@dataclass
class AttentionModel:
    #: The id that closes a text.  It also stands before the first id.
    end: int
    #: Random; that of ``end`` is 0.
    embed: np.ndarray
    #: Ids after which the trust in each guess is learned apart.
    id_row: np.ndarray
    id_share: np.ndarray
    #: How often each id came, and how often what followed is uncounted or discounted.
    ids: np.ndarray
    #: How often ids came after one or two others, with what tells their key.  Between them is the
    #: same as in ``ids`` for a pair: the key's own, or that of the two others.  The last row is none.
    followed: np.ndarray
    #: The row of each place.
    places: np.ndarray
    #: The same for keys whose place there is taken.
    more_followed: np.ndarray
    more_places: np.ndarray
    #: Sorted keys that have no place, and their numbers.  The last key is none.
    others: np.ndarray
    other_numbers: np.ndarray
    weights: dict[str, np.ndarray]


def followers(ids: np.ndarray, end: int) -> np.ndarray:
    """A key for every id with the last one, and for every id with the last two.  ``ids`` are
    those of whole texts, each closed by ``end``; nothing before it counts."""
    ids = np.concatenate([[end, end], ids]).astype(np.int64)
    one = ids[1:-1] << 16 | ids[2:]
    return np.concatenate([_ONE | one, np.where(ids[1:-1] == end, end, ids[:-2]) << 32 | one])


def triples(ids: np.ndarray, end: int) -> np.ndarray:
    """The keys of ``followers`` for the last two ids alone, and one more for every text: its
    last id and ``end``, followed by ``end``.  So every pair of ids begins as many keys as there
    are such pairs, but for ``end`` twice."""
    ids = np.concatenate([[end, end], ids]).astype(np.int64)
    last, own = ids[1:-1], ids[2:]
    keys = np.where(last == end, end, ids[:-2]) << 32 | last << 16 | own
    closed = last[(own == end) & (last != end)]
    return np.concatenate([keys, closed << 32 | end << 16 | end])


def pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ids that begin sorted ``triples``, and the first key of each."""
    both = keys >> 16
    first = np.flatnonzero(np.diff(both, prepend=-1))
    return both[first], first


def pair_counts(keys: np.ndarray, n: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``pairs`` of different keys that came ``n`` times, how often each pair came, and how
    many different ids followed it."""
    pair, first = pairs(keys)
    times = np.add.reduceat(n, first) if len(first) else np.zeros(0, np.int64)
    # Keys that begin with two ends are those of first ids.
    times[pair == (end << 16 | end)] = n[keys == (end << 32 | end << 16 | end)].sum()
    return pair, times, np.diff(first, append=len(keys))


def windows(ids: np.ndarray, ends: np.ndarray, end: int, first: int = 0, step: int = 1):
    """Windows of every ``step``-th block from ``first`` on, over texts that lie one after the
    other and end at ``ends``; which ids of the blocks there are; and the texts' first blocks.

    A window has the ids of its block, and before them those of one block and one id more.
    Where there is none it has ``end``."""
    begins = np.append(0, ends[:-1])
    blocks = np.append(0, np.cumsum(-(-(ends - begins) // BLOCK)))
    chosen = np.arange(first, blocks[-1], step)
    text = np.searchsorted(blocks, chosen, side="right") - 1
    start = begins[text] + (chosen - blocks[text]) * BLOCK
    at = start[:, None] + np.arange(-BLOCK - 1, BLOCK)
    own = (at >= begins[text][:, None]) & (at < ends[text][:, None])
    window = np.where(own, ids.take(at, mode="clip"), end).astype(np.int32)
    return window, own[:, BLOCK + 1 :], blocks


def untrained(counts: np.ndarray, end: int, keys: np.ndarray, n: np.ndarray) -> AttentionModel:
    """A model of what was counted: all ids, and the keys of ``followers``."""
    row = np.empty(len(counts), np.int64)
    row[np.argsort(-counts, kind="stable")] = np.arange(len(counts)).clip(max=TRUSTED)
    random = np.random.default_rng(3)
    embed = random.standard_normal((len(counts), WIDTH)).astype(np.float32) * np.float32(WIDTH**-0.5)
    embed[end] = 0
    share = ((counts + 0.5) / (counts.sum() + 0.5 * len(counts))).astype(np.float32)

    # Two last ids came as often as the later one followed the other.
    is_one, part = keys >= _ONE, n - DISCOUNT
    last = (keys[is_one] >> 16) & 0xFFFF
    ids = _numbers(counts, counts - np.bincount(last, part[is_one], len(counts)))
    ones, times = keys[is_one], n[is_one]
    order = np.argsort(ones)
    ones, times = ones[order], times[order]
    context = _ONE | keys[~is_one] >> 16
    place = np.searchsorted(ones, context).clip(max=max(0, len(ones) - 1))
    known = ones[place] == context if len(ones) else np.zeros(0, bool)
    # What follows the end of a text follows one id.
    known &= (context & 0xFFFF) != end
    left = times - np.bincount(place[known], part[~is_one][known], len(ones))
    twos, n, pair = keys[~is_one][known], n[~is_one][known], place[known]
    followed = _placed(np.append(twos, ones), *_with_pairs(n, pair, times, left))
    w = {
        # At first, attention goes to what followed the last id before.
        "query": 2 * np.eye(WIDTH, dtype=np.float32),
        "key": 2 * np.eye(WIDTH, dtype=np.float32),
        "trust": np.tile(np.arange(GUESSES, dtype=np.float32), (TRUSTED + 1, 1)),
        "trust_met": np.zeros((2, GUESSES), np.float32),
        "place": np.full((BLOCK, READ), -3, np.float32),
    }
    return AttentionModel(end, embed, row, share, ids, *followed, w)


def with_ids_followed(model: AttentionModel, counts: np.ndarray, kinds: np.ndarray) -> AttentionModel:
    """The model, told how often each id came and how many different ids followed it."""
    return replace(model, ids=_numbers(counts, DISCOUNT * kinds))


def with_followed(
    model: AttentionModel, keys: np.ndarray, n: np.ndarray, pair: np.ndarray, times: np.ndarray, kinds: np.ndarray
) -> AttentionModel:
    """The model with counts of ``triples`` and of their pairs, as by ``pair_counts``, in the order
    of the keys.  It needs those alone that are in the texts it is to read."""
    of_pair = np.cumsum(np.diff(keys >> 16, prepend=-1) != 0) - 1
    numbers = _with_pairs(n, of_pair, times, DISCOUNT * kinds)
    names = ("followed", "places", "more_followed", "more_places", "others", "other_numbers")
    return replace(model, **dict(zip(names, _placed(np.append(keys, _ONE | pair), *numbers), strict=True)))


def _with_pairs(n: np.ndarray, pair: np.ndarray, times: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often keys of two last ids came, then those of one, and the numbers of their pairs."""
    pairs = _numbers(times, left)
    return np.append(n, times), np.append(pairs.take(pair, axis=0), pairs, axis=0)


def _placed(keys: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, ...]:
    """What a model that has all these keys knows of them, from ``followed`` to ``other_numbers``."""
    numbers = np.zeros((len(keys) + 1, 4), np.float32)
    numbers[:-1, 0], numbers[:-1, 1:3] = n, pairs
    places, late = _table(keys, numbers, PLACES)
    more = numbers[np.append(late, -1)]
    more_places, later = _table(keys[late], more, MORE_PLACES)
    later = later[np.argsort(keys[late[later]])]
    return numbers, places, more, more_places, np.append(keys[late[later]], _LAST), more[np.append(later, -1)]


def _table(keys: np.ndarray, numbers: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """The row of each place, and which keys have none.  Tells the rows' keys in ``numbers``."""
    if not len(keys):
        places = 1
    rest = keys // places
    place = keys - rest * places
    numbers[:-1, 3] = rest.astype(np.uint32).view(np.float32)
    numbers[-1, 3:].view(np.uint32)[:] = _NO_KEY
    # Frequent keys are looked up more often, so they take the places of others.
    all_keys = often = np.arange(len(keys), dtype=np.int32)
    taken = np.full(places, len(keys), np.int32)
    taken[place] = all_keys
    n = np.ascontiguousarray(numbers[:-1, 0])
    for least in (4, 32, 256, 2048):
        often = often[n[often] >= least]
        taken[place[often]] = often
    return taken, np.flatnonzero(taken[place] != all_keys)


def _numbers(times: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Rows of counts and what is left of them."""
    return np.stack([times, left], axis=1).astype(np.float32)


def _counted(model: AttentionModel, keys: np.ndarray) -> np.ndarray:
    """The numbers of the keys, 0 for those that were not counted."""
    rows, late = _at_places(model.followed, model.places, keys.ravel())
    wanted = keys.ravel()[late]
    more, later = _at_places(model.more_followed, model.more_places, wanted)
    wanted = wanted[later]
    at = np.searchsorted(model.others, wanted)
    more[later] = model.other_numbers.take(at, axis=0) * (model.others.take(at) == wanted)[:, None]
    rows[late] = more
    return rows.reshape(*keys.shape, 4)


def _at_places(numbers: np.ndarray, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers at the places of keys, and where those are of another key."""
    rest = keys // len(places)
    rows = numbers.take(places.take(keys - rest * len(places)), axis=0)
    return rows, np.flatnonzero(rows[:, 3].view(np.uint32) != rest)


def guesses(model: AttentionModel, window: np.ndarray, learned: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """What each guess gives the ids of a block, and the logarithms of how often the last id
    and the last two were met.

    Of ``learned`` texts, which were counted, each id is taken from the counts first; or else
    the model would trust them too much."""
    ids = np.ascontiguousarray(window.T[BLOCK - 1 :], np.int64)
    one = ids[:-1] << 16 | ids[1:]
    twos = _counted(model, ids[:-2] << 32 | one[1:])
    # Pairs are counted with the ids after them.  Others are looked up: a block's last pair, and
    # those before an id that never followed them.
    times, left = np.zeros((2, *one.shape), np.float32)
    times[:-1], left[:-1] = twos[..., 1], twos[..., 2]
    late = np.flatnonzero(times == 0)
    ones = _counted(model, _ONE | one.ravel()[late])
    times.ravel()[late], left.ravel()[late] = ones[:, 1], ones[:, 2]
    last = model.ids.take(ids[1:-1], axis=0)
    before = times[:-1] * (ids[1:-1] != model.end)
    share = model.id_share.take(ids[2:])
    by_one = _guess(last[..., 0], last[..., 1], times[1:], share, learned)
    by_two = _guess(before, left[:-1], twos[..., 0], by_one, learned)
    return np.stack([share, by_one, by_two]).T, np.log(np.maximum(np.stack([last[..., 0], before]), 1)).T


def _guess(times: np.ndarray, left: np.ndarray, n: np.ndarray, other: np.ndarray, learned: bool) -> np.ndarray:
    """The share of an id that followed the last ids ``n`` of their ``times``; what is ``left``
    of these is shared out by another guess."""
    if learned:
        left = left - np.where(n == 1, DISCOUNT, n == 0)
        times, n = times - 1, n - 1
    share = (np.maximum(n - DISCOUNT, 0) + left * other) / np.maximum(times, 1)
    return np.where(times > 0, share, other)


#: Bounds what is exponentiated; trained models stay far below it.
LARGEST = np.float32(60)
#: Ids of a window that come after the one that is read last.
_AHEAD = np.triu(np.full((BLOCK, READ), -1e9, np.float32), BLOCK)
#: Blocks to learn from at a time, and to score.
BATCH = 256
SCORED = 1024


@dataclass
class _Trust:
    """What a model reads in some windows, and its trust in each id there and each guess."""

    before: np.ndarray
    last: np.ndarray
    rows: np.ndarray
    query: np.ndarray
    key: np.ndarray
    ids: np.ndarray
    guesses: np.ndarray

    def sums(self) -> np.ndarray:
        return self.ids.sum(axis=0) + self.guesses.sum(axis=0)


def _trust(model: AttentionModel, w: dict, window: np.ndarray, met: np.ndarray) -> _Trust:
    """``window`` has a row for each place in the windows."""
    n = window.shape[1]
    read = model.embed.take(window[:-1].T, axis=0)
    before, last = read[:, :READ].reshape(-1, WIDTH), read[:, BLOCK:].reshape(-1, WIDTH)
    query = (last @ w["query"]).reshape(n, BLOCK, WIDTH)
    key = (before @ w["key"]).reshape(n, READ, WIDTH)
    # Small matrices are multiplied much faster if the second is not a transposed view.
    ids = key @ np.ascontiguousarray(query.transpose(0, 2, 1))
    ids = np.ascontiguousarray(ids.reshape(n, -1).T).reshape(READ, BLOCK, n)
    ids += (w["place"] + _AHEAD).T[:, :, None]
    np.exp(np.minimum(ids, LARGEST, out=ids), out=ids)
    # Ends of texts, and what would lie before a text, do not come again.
    ids *= (window[1:-1, None] != model.end).astype(ids.dtype)
    rows = model.id_row.take(window[BLOCK:-1].ravel())
    trust = w["trust"].take(rows, axis=0).T + w["trust_met"].T @ met.reshape(2, -1)
    trust = np.exp(np.clip(trust, -LARGEST, LARGEST, out=trust), out=trust)
    return _Trust(before, last, rows, query, key, ids, trust.reshape(GUESSES, BLOCK, n))


def _right(trust: _Trust, window: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trust in those ids of a window that are the one that comes next, and in each guess as
    far as it gives that one."""
    same = window[1:-1, None] == window[BLOCK + 1 :]
    return trust.ids * same, trust.guesses * found


def block_scores(model: AttentionModel, window: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The sum of natural log probabilities of each block's ids."""
    sums = np.zeros(len(window))
    for i in range(0, len(window), SCORED):
        part, own = window[i : i + SCORED], known[i : i + SCORED]
        found, met = guesses(model, part)
        part = np.ascontiguousarray(part.T)
        trust = _trust(model, model.weights, part, met.T)
        same, right = _right(trust, part, found.T)
        score = np.log((same.sum(axis=0) + right.sum(axis=0)) / trust.sums())
        sums[i : i + SCORED] = np.where(own.T, score, 0).sum(axis=0, dtype=np.float64)
    return sums


class Learner:
    """Fits a copy of a model's weights to blocks of texts, by Adam."""

    def __init__(self, model: AttentionModel, rate: float):
        self.model, self.rate, self.step, self.seen = model, rate, 0, 0
        self.weights = {k: v.copy() for k, v in model.weights.items()}
        self.mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in self.weights.items()}

    def learn(self, window: np.ndarray, known: np.ndarray, passes: int = 1) -> None:
        """Read every one of the ``windows`` so many times, in random order."""
        random = np.random.default_rng(self.seen)
        order = np.concatenate([random.permutation(len(window)) for _ in range(passes)])
        self.seen += len(window)
        # They do not depend on what is learned, so they are made once for all passes.
        found, met = map(np.ascontiguousarray, guesses(self.model, window, learned=True))
        for i in range(0, len(order), BATCH):
            own = order[i : i + BATCH]
            guessed = found.take(own, axis=0), met.take(own, axis=0)
            self._follow(gradient(self.model, self.weights, window[own], known[own], guessed))

    def _follow(self, found: dict[str, np.ndarray]) -> None:
        """A step along the gradient."""
        self.step += 1
        rate = self.rate * min(1, self.step / 20)
        for k, g in found.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            root = np.sqrt(self.square[k] / (1 - 0.99**self.step)) + 1e-7
            self.weights[k] -= rate * (self.mean[k] / (1 - 0.9**self.step)) / root


def gradient(
    model: AttentionModel, w: dict, window: np.ndarray, known: np.ndarray, guessed: tuple | None = None
) -> dict[str, np.ndarray]:
    """Gradient of the mean loss over known ids.  ``guessed`` are the ``guesses`` of learned
    texts, if they are there already."""
    found, met = (np.ascontiguousarray(part.T) for part in guessed or guesses(model, window, learned=True))
    window = np.ascontiguousarray(window.T)
    trust = _trust(model, w, window, met)
    same, right = _right(trust, window, found)
    share = known.T / np.float32(max(1, known.sum()))
    # The loss is the log of all trust less that of the trust in what came.
    whole = share / trust.sums()
    came = share / (same.sum(axis=0) + right.sum(axis=0))
    ids = trust.ids * whole
    ids -= same * came
    given = (trust.guesses * whole - right * came).reshape(GUESSES, -1)
    by_block = np.ascontiguousarray(ids.reshape(READ * BLOCK, -1).T).reshape(-1, READ, BLOCK)
    query = (by_block.transpose(0, 2, 1) @ trust.key).reshape(-1, WIDTH)
    key = (by_block @ trust.query).reshape(-1, WIDTH)
    rows = [np.bincount(trust.rows, g, TRUSTED + 1) for g in given]
    return {
        "query": trust.last.T @ query,
        "key": trust.before.T @ key,
        "trust": np.stack(rows, axis=1).astype(given.dtype),
        "trust_met": met.reshape(2, -1) @ given.T,
        "place": ids.sum(axis=2).T,
    }


def flat_weights(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in sorted(weights)]).astype(np.float64)


def with_weights(model: AttentionModel, flat: np.ndarray) -> AttentionModel:
    """The model with other weights, given as by ``flat_weights``."""
    weights, at = {}, 0
    for k in sorted(model.weights):
        old = model.weights[k]
        weights[k] = flat[at : at + old.size].reshape(old.shape).astype(np.float32)
        at += old.size
    return replace(model, weights=weights)
