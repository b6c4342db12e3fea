"""Entities covered by the quality checks. To add one, declare it here and add its rules to the catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from siftgate.operators.enrich import LatestChild, LookupJoin, Lookup, ParentProbe


@dataclass(frozen=True)
class Entity:
    """A versioned source table and its staging configuration.

    Attributes:
        name: Identifier used in the catalog, the summary and stored table names.
        source: The history table, which must have `createddate` and `updateddate`.
        key: The business key column.
        typed_text: Declared types of columns that arrive as strings.
        narrow_types: Declared types of columns that a warehouse may store as any integer. Others keep their type.
        geometry: Columns that contain hex-encoded points.
        text_limits: Maximum lengths of string columns, in code points.
        links: Joins that enrich the staged record with columns from related tables.
    """

    name: str
    source: str
    key: str
    typed_text: Mapping[str, str] = field(default_factory=dict)
    narrow_types: Mapping[str, str] = field(default_factory=dict)
    geometry: tuple[str, ...] = ()
    text_limits: Mapping[str, int] = field(default_factory=dict)
    links: tuple[LookupJoin, ...] = ()

    @property
    def type_exceptions(self) -> dict[str, str]:
        """Type overrides for columns whose staged type may differ from the one inferred from their stored type."""
        return {
            **self.narrow_types,
            **self.typed_text,
            **dict.fromkeys(self.geometry, "geometry"),
        }

    @property
    def source_tables(self) -> list[str]:
        """Names of the history table and the tables joined to it."""
        return [self.source, *(link.table for link in self.links)]

    def table(self, prefix: str) -> str:
        """Return the name of the entity's 'staging', 'violations', 'good' or 'bad' table."""
        return f"{prefix}_{self.name}"


# String columns grouped by maximum length. Projects and requests share the same limits.
_COLUMNS_BY_LIMIT = {
    32: "projectcode",
    40: "projectshortname",
    64: "coordinatoremail coordinatortel goodsnewunit itnewunit projectjobasset responsibleemail responsibletel",
    256: """
        coordinatorname coordinatorposition createdby integrationcoordinatoremail integrationcoordinatorname
        integrationcoordinatorposition integrationcoordinatortel integrationevaduration integrationindicator
        integrationoperation integrationref integrationresponsibleemail integrationresponsiblename
        integrationresponsibleposition integrationresponsibletel integrationstatusother
        integrationunitresponsible projectname projectnameforrename responsiblename responsibleposition
        strategicresourceemployee strategicresourceequipment strategicresourcetech updatedby
        updatedbyconstruction updatedbypurchase updatedbysuccess updatedbysurvey waterother""",
    450: "budgetrequestnumber",
    512: "responsibleunittext",
    1024: """
        operationareatext river strategicindicator strategicindicatorkpi strategicobjective strategicoutput
        strategicresult""",
    2048: """
        committee integrationareatext integrationbenefit integrationevaequipment integrationevaimplement
        integrationguideline integrationobjective integrationoutput integrationqualitative
        integrationquantitative integrationreason integrationresult integrationtarget landreason needreason
        powerreservecontentsummary powerreserveeffect powerreservereason powerreserveresultoutcome reason
        reserveofurgentcontentsummary reserveofurgenteffect reserveofurgentreason reserveofurgentresultoutcome
        supervisor waterproblem waterprojectdetail""",
}
_TEXT_LIMITS = {
    name: limit for limit, names in _COLUMNS_BY_LIMIT.items() for name in names.split()
}

# The 32-bit integer and boolean columns of projects and requests.
_COLUMNS_BY_NARROW_TYPE = {
    "int": """
        activitytypecustomid activitytypeid addwateruseramount approveduserid budgetdroughtglcodeid
        budgetrequeststatusid budgetrequesttypeid budgetrequestyearlytypeid budgetyearno costcenterid
        disbursestatusid durablegoodsid durablegoodsnewid endpaymentyear entitystatusid existpiperepairamount
        existpipetypeid existpipeyear existwateruseramount goodsnewamount goodsreasonitemtypeid havebudgetrequest
        imageid installmeteramount installmetersize installmetertypeid integrationamphoeid integrationplanid
        integrationprojecttypeid integrationprovinceid integrationtambonid integrationunderprovinceid
        investbudgetrequestid investwbsid itnewamount itreasonitemtypeid landenteryear leasingtypeid
        nationstrategicplanitemid newlandtypeid newpipetypeid operationbudgetrequestid planday procurementtypeid
        progressreportissuetypegroupid progressreportissuetypeid progressreportstepid
        progressreportsummarystatusid projectboqtypeid projectdurationtypeid projectformattypeid projectjobtypeid
        projectpipetypeid projecttortypeid projecttransitionid projecttypeid projectwatertypeid
        provincialallocationstate referdocumentid requestid reserveofurgenttypeid responsibleamphoeid
        responsibleprovinceid responsibletambonid sapstatusid startpaymentyear strategicplanitemid
        strategicplaniteminworkid supportingdocumentid uselandtypeid""",
    "boolean": """
        changebudgetyearlytype hasexistland hasnewland hasprojectlimit1m1 hasprojectlimit1m2 hasuseland
        integrationispresident integrationisresolution integrationisstatusother integrationisunderprovince
        isdeleted istracking waterproblemconform""",
}
_NARROW_TYPES = {
    name: dtype
    for dtype, names in _COLUMNS_BY_NARROW_TYPE.items()
    for name in names.split()
}

FUNDING_CODE = Lookup(
    "code", "code_details", "gscodedetailid", ("amount",), on="source_gscodedetailid"
)

# Join path: project -> latest payment -> that payment's latest funding line -> funding code.
PAYMENT_CHAIN = (
    LatestChild("payment", "monthly_payments", "projectid", ("paymentid",)),
    LatestChild(
        "source",
        "payment_sources",
        "paymentid",
        ("gscodedetailid",),
        on="payment_paymentid",
    ),
    FUNDING_CODE,
)

PROJECT = Entity(
    name="project",
    source="project_history",
    key="projectid",
    typed_text={
        "startyear": "int",
        "endyear": "int",
        "pipelength": "float",
        "approvedate": "timestamp",
        "isfinish": "boolean",
    },
    narrow_types=_NARROW_TYPES,
    geometry=("sitelocation", "startlocation", "endlocation", "polygon"),
    text_limits={
        **_TEXT_LIMITS,
        "request_integrationareatext": 2048,
        "status_statusname": 256,
    },
    links=(
        LatestChild(
            "request",
            "request_history",
            "projectid",
            ("integrationareatext", "projectstartdate", "projectenddate"),
        ),
        *PAYMENT_CHAIN,
        Lookup(
            "status", "progress_statuses", "progressreportstatusid", ("statusname",)
        ),
    ),
)

REQUEST = Entity(
    name="request",
    source="request_history",
    key="budgetrequestid",
    typed_text={
        "processingtimedays": "int",
        "score": "float",
        "approveddate": "timestamp",
        "hasexistland": "boolean",
    },
    narrow_types=_NARROW_TYPES,
    geometry=(
        "siteposition",
        "integrationposition",
        "startlocation",
        "endlocation",
        "polygon",
    ),
    text_limits=_TEXT_LIMITS,
    links=(ParentProbe("project", "project_history", "projectid"),),
)

PAYMENT = Entity(
    name="payment",
    source="monthly_payments",
    key="paymentid",
    links=(ParentProbe("project", "project_history", "projectid"),),
)

ENTITIES = {entity.name: entity for entity in (PROJECT, REQUEST, PAYMENT)}
