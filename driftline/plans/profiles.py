"""Service profiles: the monitored services as rows of configuration.

All monitors run one plan; what differs between services is held here and
compiled into ``CASE WHEN service = ...`` expressions, so one pass over a mixed
message table serves every service.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Alarm:
    """A window alarm: count matching calls per key and window, fire at ``threshold``."""

    rule: str                 # 'slow', 'slow_strict', 'failed' or 'slow_or_failed'
    key: tuple[str, ...]      # grouping columns besides service and window
    threshold: int
    limit_ms: float | None = None   # overrides the profile limit for 'slow' rules


@dataclass(frozen=True)
class ServiceProfile:
    name: str
    guard: str = "all"                    # 'markers' (t= and &f=), 'non_blank' or 'all'
    envelope: tuple = ("whole",)          # ('tab', n), ('from', marker) or ('whole',)
    slow_limit_ms: float | None = None    # None: never slow
    latency_scale: float = 1.0            # 1000 for services that log seconds
    failure_status: str = "0"             # status code that means failure
    failure_when_absent: bool = True      # an absent status is a failure
    daily_failures: str = "not_success"   # 'not_success', 'zero_or_null' or 'zero'
    cut_caller: bool = False              # cut the caller before its first '_'
    log_id_from_caller: bool = False      # absent logid: the caller's second '_' token
    daily_group: str = "worker"           # worker, or caller, for the daily group level
    counts_hosts: bool = False
    alarm: Alarm | None = None
    incidents: str = "slow_or_failed"     # 'slow_or_failed', 'never' or 'alerts'
    incident_failure_needs_zero: bool = False
    product_limits: dict = field(default_factory=dict)  # product_name -> slow limit
    product_default_ms: float | None = None


_TAB4 = ("tab", 4)


def _tab_service(name: str, limit: float, fires: int) -> ServiceProfile:
    return ServiceProfile(name, guard="markers", envelope=_TAB4, slow_limit_ms=limit,
                          alarm=Alarm("slow", ("worker",), fires))


PROFILES: dict[str, ServiceProfile] = {p.name: p for p in [
    _tab_service("cv_title", 100, 50),
    _tab_service("cv_education", 500, 50),
    _tab_service("cv_entity", 1000, 100),
    _tab_service("cv_workyear", 500, 50),
    _tab_service("edps", 10000, 50),
    _tab_service("es_servers", 1000, 50),
    _tab_service("uniq_server", 5000, 50),
    _tab_service("mainpage_recommendation", 1000, 100),
    _tab_service("search_digest", 1000, 100),
    _tab_service("user_act", 1000, 100),
    ServiceProfile("jd_feature", guard="markers", envelope=("from", "t="), slow_limit_ms=1000,
                   latency_scale=1000.0, alarm=Alarm("slow", ("worker",), 50)),
    ServiceProfile("crop_tag", guard="markers", envelope=("from", "t="), slow_limit_ms=1000,
                   failure_status="1", failure_when_absent=False,
                   alarm=Alarm("slow_or_failed", ("caller", "worker"), 500), incidents="never"),
    ServiceProfile("jd_bi", envelope=("from", "f="), alarm=Alarm("failed", ("worker",), 100)),
    ServiceProfile("position", envelope=("from", "t="), counts_hosts=True,
                   alarm=Alarm("failed", ("caller", "worker"), 50)),
    ServiceProfile("gsystem", slow_limit_ms=5000, cut_caller=True, daily_failures="zero", counts_hosts=True,
                   alarm=Alarm("slow_strict", ("worker",), 50, 5000), incident_failure_needs_zero=True),
    ServiceProfile("icdc", guard="non_blank", slow_limit_ms=5000, daily_failures="zero_or_null",
                   counts_hosts=True, alarm=Alarm("slow_strict", ("worker",), 50, 5000)),
    ServiceProfile("relation", daily_failures="zero_or_null", product_limits={"recommend": 2000},
                   product_default_ms=500, alarm=Alarm("slow", ("worker_name",), 50, 5000)),
    ServiceProfile("tag_predict", daily_group="caller", counts_hosts=True,
                   alarm=Alarm("failed", ("worker",), 50)),
    ServiceProfile("tag_predict_for_edps", daily_group="caller", counts_hosts=True,
                   alarm=Alarm("failed", ("worker",), 50)),
    ServiceProfile("resume_parse", guard="markers"),
    ServiceProfile("tob", cut_caller=True, log_id_from_caller=True, incidents="alerts"),
]}

MONITORED = tuple(PROFILES)

# Older one-minute alarm of the first generation of monitors.
MINUTE_ALARM_SERVICES = ("gsystem", "icdc")
MINUTE_ALARM_LIMIT_MS = 5000.0
MINUTE_ALARM_COUNT = 3

# Services whose per-event alarm job sends one alert per explicit failure.
FAILURE_ALERT_SERVICES = ("tob", "gsystem")
DETAIL_ALERT_SERVICE = "resume_parse"
DETAIL_ALERT_EXCLUDED_CALLER = "spider"


def services_where(pred) -> list[str]:
    return [p.name for p in PROFILES.values() if pred(p)]


def by_service(service: Column, value_of, default) -> Column:
    """Compile a per-profile value into one CASE expression over ``service``.

    ``value_of(profile)`` returns a Column or a literal; profiles with equal
    values share a branch, and those whose value equals ``default`` the ELSE
    branch.  Few branches keep the generated code small enough to be compiled.
    """
    groups: dict = {}
    for p in PROFILES.values():
        v = value_of(p)
        if isinstance(v, Column) or v != default:
            groups.setdefault(str(v) if isinstance(v, Column) else (type(v), v), (v, []))[1].append(p.name)
    out = default if isinstance(default, Column) else F.lit(default)
    expr = None
    for v, names in groups.values():
        cond, value = service.isin(*names), v if isinstance(v, Column) else F.lit(v)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return out if expr is None else expr.otherwise(out)
