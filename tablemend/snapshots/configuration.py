"""One-off configuration patches for an upgrade, with values optionally looked up in other tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.errors import PlanError
from tablemend.functions.predicates import any_of, is_true
from tablemend.operators.joins import union_with_labels
from tablemend.operators.mutate import update_where
from tablemend.operators.names import unique_column_name
from tablemend.partners.channels import SupportContact, hand_over_channels
from tablemend.snapshots.sanitize import PARAMETER, WEBSITE
from tablemend.sources.schemas import COMPANIES, FIELDS, PARTNERS, MODEL_DATA
from tablemend.sources.snapshot import Source
from tablemend.sources.working_copy import WorkingCopy, editing

AMBIGUOUS_LOOKUPS = "ambiguous_lookups"


@dataclass(frozen=True)
class Lookup:
    """A scalar lookup of the SQL expression ``value`` on the row matching ``where``; null if no row matches.

    If multiple rows match, the lowest id is used and the lookup is reported as ambiguous unless ``several`` is set.
    """

    table: str
    value: str
    where: str
    several: bool = False


@dataclass(frozen=True)
class Patch:
    """Set the column ``name`` on rows matching ``where`` to a string ``value`` or to the result of a ``lookup``.

    If ``setting`` names a model, the patch targets the rows' settings with that model and name instead. Parameters are
    upserted as a single active setting. For other models, all existing matches are updated.
    """

    table: str
    name: str
    value: str | None = None
    lookup: Lookup | None = None
    where: str = "true"
    setting: str | None = None

    def _is_own(self, setting: Column) -> Column:
        return is_true(
            (setting["model"] == self.setting) & (setting["name"] == self.name)
        )

    def assignment(self) -> dict[str, Column]:
        value = F.lit(self.value).cast("string")
        if self.setting is None:
            return {self.name: value}

        def update_setting(setting: Column) -> Column:
            return F.when(
                self._is_own(setting), setting.withField("value", value)
            ).otherwise(setting)

        if self.setting != PARAMETER:
            return {"settings": F.transform("settings", update_setting)}
        fields = {
            "model": self.setting,
            "name": self.name,
            "value": value,
            "active": True,
        }
        other_settings = F.filter(
            F.coalesce("settings", F.array()), lambda setting: ~self._is_own(setting)
        )
        new_setting = F.struct(
            *(F.lit(field_value).alias(field) for field, field_value in fields.items())
        )
        return {"settings": F.concat(other_settings, F.array(new_setting))}

    def outcome(self) -> Column:
        """Return an array of the current (name, value) pairs for the column or settings this patch targets."""
        if self.setting is None:
            return F.array(
                F.struct(
                    F.lit(self.name).alias("name"),
                    F.col(self.name).cast("string").alias("value"),
                )
            )
        matching_settings = F.filter("settings", lambda setting: self._is_own(setting))
        return F.transform(
            matching_settings, lambda setting: setting.dropFields("model", "active")
        )


def _build_external_id_lookup(module: str, name: str) -> Lookup:
    return Lookup(MODEL_DATA, "res_id", f"module = '{module}' AND name = '{name}'")


SUPPORT_EMPLOYER = Lookup(PARTNERS, "id", "active AND is_company", several=True)

UPGRADE_PATCHES = (
    Patch(COMPANIES, "shop", "https://shop.test.invalid", setting=WEBSITE),
    Patch(COMPANIES, "pro", "https://pro.test.invalid", setting=WEBSITE),
    Patch(COMPANIES, "support.subscribed_roles", "role.support", setting=PARAMETER),
    Patch(
        COMPANIES,
        "payment.provider_id",
        lookup=_build_external_id_lookup("gateway", "payment_acquirer"),
        setting=PARAMETER,
    ),
    Patch(
        COMPANIES,
        "payment.redirect_form_view_id",
        lookup=_build_external_id_lookup("gateway", "redirect_form"),
        setting=PARAMETER,
    ),
    Patch(
        FIELDS,
        "translate",
        "true",
        where="model = 'product.template' AND name = 'sale_line_warn_msg'",
    ),
    Patch(FIELDS, "translate", "true", where="model = 'website' AND name = 'name'"),
)


def resolve_lookups(
    db: WorkingCopy, patches: Sequence[Patch], strict: bool
) -> list[Patch]:
    """Return the patches with their lookups resolved to values. Collects one row per lookup to the driver."""
    values, ambiguous = {}, []
    for lookup in dict.fromkeys(patch.lookup for patch in patches if patch.lookup):
        matches_df = db.stored(lookup.table).filter(lookup.where)
        values[lookup], count = matches_df.agg(
            F.min_by(F.expr(lookup.value).cast("string"), "id"), F.count("*")
        ).first()
        if count > 1 and not lookup.several:
            ambiguous.append(f"{count} rows of {lookup.table} where {lookup.where}")
    db.warn_about(
        AMBIGUOUS_LOOKUPS, ambiguous, "lookups that match several rows", strict
    )
    return [
        (
            replace(patch, value=values[patch.lookup], lookup=None)
            if patch.lookup
            else patch
        )
        for patch in patches
    ]


def _patch_table(db: WorkingCopy, table: str, patches: Sequence[Patch]) -> DataFrame:
    df = db.stored(table)
    flags_by_target: dict[Patch, list[Column]] = {}
    for patch in patches:
        flag_col = unique_column_name("patched", df)
        df = update_where(df, F.expr(patch.where), patch.assignment(), flag_col)
        flags_by_target.setdefault(
            Patch(table, patch.name, setting=patch.setting), []
        ).append(F.col(flag_col))
    db.update(table, df, patched=any_of(map(any_of, flags_by_target.values())))
    patched_values = (
        F.when(any_of(flags), target.outcome()).otherwise(F.array())
        for target, flags in flags_by_target.items()
    )
    return df.select(
        "id", F.inline(F.flatten(F.array_compact(F.array(*patched_values))))
    )


def _patch_tables(db: WorkingCopy, patches: Sequence[Patch]) -> DataFrame:
    if not patches:
        raise PlanError("there is no patch to apply")
    by_table = {
        patch.table: [other for other in patches if other.table == patch.table]
        for patch in patches
    }
    return union_with_labels(
        "table_name",
        {
            table: _patch_table(db, table, table_patches)
            for table, table_patches in by_table.items()
        },
    )


def apply_patches(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    patches: Sequence[Patch],
    strict: bool = False,
) -> DataFrame:
    """Apply patches in order, writing each table once. Returns the resulting (table_name, id, name, value) rows.

    All lookups read the unpatched tables. An ambiguous lookup is reported, or fails the job in strict mode.
    """
    with editing(spark, source, target) as db:
        return _patch_tables(db, resolve_lookups(db, patches, strict))


def apply_configuration_patches(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    patches: Sequence[Patch] = UPGRADE_PATCHES,
    contact: SupportContact = SupportContact(),
    employer: Lookup = SUPPORT_EMPLOYER,
    strict: bool = False,
) -> DataFrame:
    """Reassign the channels to a new support contact, link it to its ``employer``, and apply the upgrade patches.

    The default patches set two website URLs and three parameters, and make two fields translatable. Run this job
    instead of ``prune_channel_members``. If that job has already run, use the otherwise equivalent ``apply_patches``.
    """
    with editing(spark, source, target) as db:
        parent_patch, *patches = resolve_lookups(
            db, [Patch(PARTNERS, "parent_id", lookup=employer), *patches], strict
        )
        support_id = hand_over_channels(
            db, contact, parent_patch.value and int(parent_patch.value)
        )
        patched_df = _patch_tables(db, patches)
    support_df = db[PARTNERS].filter(F.col("id") == support_id)
    return patched_df.union(
        support_df.select(F.lit(PARTNERS), "id", F.inline(parent_patch.outcome()))
    )
