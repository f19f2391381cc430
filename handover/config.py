"""Per-market job configuration.

The three wide-table jobs differ only in which periods each feed is read
for, whether the market has an affluence feed and which home-area columns describe
it. One `MarketConfig` captures all of that, so a new market is a new entry here
rather than a new script.

Period lists are aligned by position: the n-th period of every feed list is
"month n" of the job. That is how Thai life stages, which run two months behind,
are matched to the switch month they belong to.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# The advertising ID of devices that opted out of tracking.
ZERO_ID = "00000000-0000-0000-0000-000000000000"

QUARTER = ("202101", "202102", "202103")


@dataclass(frozen=True)
class MarketConfig:
    """Which slices of each feed one market's job reads.

    market              market code as stored in every feed
    switch_periods      periods of the switch feed; their 1-based position is `month`
    telco_periods       telco profile periods, aligned with switch_periods by position
    lifestage_periods   life-stage list periods, aligned by position
    affluence_periods   affluence periods, aligned by position; empty = no affluence feed
    area_columns        home_locations columns used as (admin1, admin2, admin3)
    area_names          output names of those columns in the market's own tables
    """

    market: str
    switch_periods: tuple[str, ...]
    telco_periods: tuple[str, ...]
    lifestage_periods: tuple[str, ...]
    area_columns: tuple[str, str, str]
    affluence_periods: tuple[str, ...] = ()
    area_names: tuple[str, str, str] | None = None

    @property
    def has_affluence(self) -> bool:
        return bool(self.affluence_periods)

    @property
    def output_area_names(self) -> tuple[str, str, str]:
        return self.area_names or self.area_columns

    def with_periods(self, switch_periods: tuple[str, ...]) -> MarketConfig:
        """The same market for some of its months; every feed keeps the periods that
        stand at the same positions of its own list."""
        at = [self.switch_periods.index(p) for p in switch_periods]

        def pick(periods: tuple[str, ...]) -> tuple[str, ...]:
            return tuple(periods[i] for i in at) if periods else ()

        return replace(
            self,
            switch_periods=pick(self.switch_periods),
            telco_periods=pick(self.telco_periods),
            lifestage_periods=pick(self.lifestage_periods),
            affluence_periods=pick(self.affluence_periods),
        )


MY = MarketConfig(
    market="MY",
    switch_periods=QUARTER,
    telco_periods=QUARTER,
    lifestage_periods=QUARTER,
    affluence_periods=QUARTER,
    area_columns=("home_state", "home_district", "home_parlimen"),
)

TH = MarketConfig(
    market="TH",
    switch_periods=QUARTER,
    telco_periods=QUARTER,
    # Thai life-stage lists are published two months behind the switch feed.
    lifestage_periods=("202011", "202012", "202101"),
    area_columns=("home_province", "home_district", "home_sub_district"),
)

MY_JANUARY = MY.with_periods(("202101",))

MARKETS: dict[str, MarketConfig] = {"MY": MY, "TH": TH}


@dataclass(frozen=True)
class SkewPolicy:
    """When a join key is salted: when its expected rows exceed the total divided by
    `slices` x the session's shuffle partitions. More slices split keys more finely."""

    slices: int = 2


DEFAULT_SKEW = SkewPolicy()
