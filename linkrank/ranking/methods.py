"""Ranking methods, defined as SQL expressions over a page's link ``inflow`` and its latest rank ``change``.

=========================  ===============  ====================  ======================
method                     duplicate links  pages                 stops
=========================  ===============  ====================  ======================
``classic``                deduplicated     all                   after fixed iterations
``make_converged_method``  deduplicated     all                   on convergence
``normalized``             all counted      link endpoints only   after fixed iterations
``incremental``            all counted      link endpoints only   when no change is sent
=========================  ===============  ====================  ======================

None of them redistributes the rank of dangling pages. The last two rescale their final ranks to a mean of 1.
"""

import math
from dataclasses import dataclass

from linkrank.operators.ranks import DAMPING, teleport_probability

# A change must exceed the tolerance by this margin to be sent, so that floating-point error cannot decide a tie.
_SEND_MARGIN = 1e-12


@dataclass(frozen=True, kw_only=True)
class PowerIteration:
    """Power iteration, where each step sets ``rank = teleport + damping * inflow``.

    Runs ``iterations`` times or, if that is None, until every rank changes by less than ``tolerance``. ``start`` names
    a page attribute that overrides the initial rank of 1, and ``restart`` names one that multiplies the teleport term.
    """

    iterations: int | None = None
    tolerance: float | None = None
    damping: float = DAMPING
    scale_teleport: bool = False
    weighted: bool = False
    rescaled: bool = False
    start: str | None = None
    restart: str | None = None

    def __post_init__(self) -> None:
        teleport_probability(self.damping)
        if self.iterations is None:
            if self.tolerance is None or not 0 < self.tolerance < math.inf:
                raise ValueError(
                    f"The tolerance must be positive and finite, got {self.tolerance}."
                )
        elif self.iterations < 0:
            raise ValueError(
                f"The number of iterations must not be negative, got {self.iterations}."
            )

    def first_rank(self) -> str:
        return (
            self._restart()
            if self.start is None
            else f"coalesce({self.start}, {self._restart()})"
        )

    def next_rank(self, inflow: str, n_pages: int) -> str:
        teleport = teleport_probability(self.damping) / (
            max(n_pages, 1) if self.scale_teleport else 1
        )
        return f"({teleport}d * {self._restart()} + {self.damping}d * coalesce({inflow}, 0d))"

    def _restart(self) -> str:
        return "1d" if self.restart is None else f"coalesce({self.restart}, 0d)"


@dataclass(frozen=True, kw_only=True)
class ChangePropagation:
    """Delta-based PageRank, where a page propagates its latest rank change only if it exceeds ``tolerance``.

    Smaller changes are never propagated, so this is not just power iteration with a different stopping criterion.
    """

    tolerance: float
    damping: float = DAMPING

    rescaled = True

    def __post_init__(self) -> None:
        teleport_probability(self.damping)
        if not 0 <= self.tolerance < math.inf:
            raise ValueError(
                f"The tolerance must be finite and not negative, got {self.tolerance}."
            )

    def first_rank(self) -> str:
        return f"{teleport_probability(self.damping)}d"

    def is_sent(self, change: str) -> str:
        return f"{change} - {self.tolerance}d > {_SEND_MARGIN}d"


Method = PowerIteration | ChangePropagation


def classic(
    iterations: int, scale_teleport: bool = False, damping: float = DAMPING
) -> Method:
    return PowerIteration(
        iterations=iterations, scale_teleport=scale_teleport, damping=damping
    )


def make_converged_method(
    tolerance: float, scale_teleport: bool = False, damping: float = DAMPING
) -> Method:
    return PowerIteration(
        tolerance=tolerance, scale_teleport=scale_teleport, damping=damping
    )


def normalized(iterations: int, damping: float = DAMPING) -> Method:
    if iterations < 1:
        raise ValueError(
            f"The normalized ranking needs at least one iteration, got {iterations}."
        )
    return PowerIteration(
        iterations=iterations, damping=damping, weighted=True, rescaled=True
    )


def incremental(tolerance: float, damping: float = DAMPING) -> Method:
    return ChangePropagation(tolerance=tolerance, damping=damping)
