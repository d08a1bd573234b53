"""Generate a small, fully synthetic export of adversarial test data.

Values are sampled from small pools of boundary timestamps, ties, inconsistent casing and embedded
delimiters, so collisions are frequent. Nulls are injected at random into every nullable field.
"""

import random
from datetime import datetime

from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from muster.sources.schemas import get_declared_schema
from tests.support.exports import before_export, after_export

N_DEVICES = 120
N_ITEMS = 40

_NAMES = [f"pc{n}" for n in range(25)] + [
    "PC1",
    "pc2  ",
    " pc3",
    "Büro É",
    "BÜRO é ",
    "a,b=c",
    "",
]
_GUIDS = [f"guid{n}" for n in range(300)] + ["GUID1 ", "mac1", "", " "]
_MACS = [f"mac{n}" for n in range(300)] + ["MAC1 ", "", " "] + ["shared"] * 100
_GROUPS = ["Lyon", "lyon", "Oslo ", "Datacentre SERVERS", "Tromsø", ""]
_COMPONENTS = ["SENDER", "sender ", "Reader"]
_VERSIONS = ["1.0", "1.0 ", "2,0", "2\n0", "2 0", "a=b", "3\\1", "4", "5", "Other", ""]
_BOOLEAN_STRINGS = ["True", "true", "TRUE", "true", "True ", "False", ""]
_TEXTS = ["alpha", "Alpha", "alpha ", "é", "z", ""]
_SCAN_TIMESTAMPS = [
    before_export(days=14),
    before_export(days=14, seconds=1),
    before_export(days=1),
    before_export(days=1),
    after_export(days=2),
]
_PAST_TIMESTAMPS = [before_export(days=days) for days in (70, 25, 25, 10, 1)] + [
    datetime(2024, 1, 1)
]

_VALUES = {
    "device_id": [*range(N_DEVICES + 10), *[7] * 20],
    "update_id": range(N_ITEMS + 2),
    "device_name netbios_name member_name machine_name user_name vm_host": _NAMES,
    "machine": [*_NAMES[:3], "PC1 ", "Büro É", " ", ""],
    "guid": _GUIDS,
    "macs": _MACS,
    "domain_name dns_domain": ["corp", "CORP ", "Plant.example"],
    "distinguished_name": ["CN=a,dc=CORP,DC=example,DC=test", "CN=b"],
    "client_version signature_version metric_name": _VERSIONS,
    "os_name": [
        "NT Workstation 10.0",
        "nt SERVER 10.0",
        "NT Server 6.1",
        "Workstation 6.1 Server 10",
        "Windows-7 Entreprise 6.1",
        "windows embedded standard 6.1",
        "Windows Embedded Standard 6.1 ",
        "WindowsServer2016",
        "Odd, tier=2\r\nOS",
        "Odd,_tier=2__OS",
        "",
    ],
    "os_build": [
        "10.0.17763",
        "10.0.19042",
        "10.0.14393",
        "10.0.19042.4117",
        "1001.7134",
        "n/a",
    ],
    "sites site_code": ["P01", "p01 ", "P02"],
    "discovered_at hardware_scan_at software_scan_at evaluated_at checked_at": _SCAN_TIMESTAMPS,
    "assigned_at": [
        before_export(hours=24.5),
        before_export(hours=24.5, seconds=1),
        after_export(hours=9),
    ],
    "update_scan_at": [
        before_export(hours=12),
        before_export(hours=11),
        before_export(days=30),
        after_export(days=6.5),
        after_export(days=7),
    ],
    "collected_at": [
        before_export(hours=48),
        before_export(hours=47),
        before_export(hours=1),
        after_export(hours=1),
    ],
    "created_at revised_at": _PAST_TIMESTAMPS,
    "role_list": ["LM_Server, domain-controller", "LM_Server"],
    "caption": ["Server 2008 r2", "Server 2012 or 2003", "Server 2012 R2", "Desktop"],
    "service_pack": ["Service Pack 2", "SP 5.1", "Pack 9", ""],
    "access_point scan_location": ["eu-CMG-1", "cmg2", "lan"],
    "last_evaluation client_state client_type resource_type": [1, 2],
    "result_code result_type info_code": [0, 1],
    "check_guid": ["CHECK-1", "check-1 ", "check-2", "check-3"],
    "file_path": [
        "C:\\a\\DSM.opt",
        "dsm_m.opt",
        "D:\\dsm_y.opt",
        "a/dsm.opt",
        "C:\\dsm.opt.bak",
    ],
    "body": [
        "tcpport 1500\r\nTCPServeraddress\tVault1 \t\r\n",
        "* old TCPPORT 1400\rTCPPORT 1500\ntcpserveraddr vault2",
        "TCPSERVERADDRESS vault1\u00a0\nTCPSERVERADDRESS other",
        "TCPPORT",
        "",
    ],
    "directory_os client_state_description result_detail detail source_host": _TEXTS,
    "collection_name window_name description wording application": _TEXTS,
    "bulletin_id article_id": ["B1", "b1"],
    "start_at": [
        before_export(hours=hours)
        for hours in (600, 26, 2, 1, 0, -1, -2, -335, -336, -400)
    ],
    "duration_min": [60, 60, 120, 3000, 0, -30],
    "plan_year": [2024, 2024, 2000, 2099, 1999],
    "first_month": [1, 2, 10, 0],
    "last_month": [2, 12, 12, 13],
    "offset_days offset_weeks": [0, 3, -2],
    "label": ["Servers.Patching.Required.Last", "a, b=c\n", ""],
    "device_class": ["Servers", "Servers", "servers", "Workstations"],
    "title_like": ["%serv%req%month%", "%WORKS%", "%", "nothing"],
    "excludes": ["%office%", "%pilot%", "%c:\\_%"],
    "also_like": ["%baseline", "_"],
    "updates_last updates_overall signatures": _BOOLEAN_STRINGS,
    "granted_to user_groups": ["Ops", "ops ", "Équipe", "éQUIPE", "Help", "", " "],
    "assignment_id": ["A1", "A2", "a1", "A3"],
    "policy_id": ["P9", "P9", "P9", "P10"],
    "item_kind": ["group", "update", "update", "other"],
    "title": [
        "Servers Required Monthly Security",
        "SERVERS and workstations required MONTHLY",
        "Workstations Required Monthly Pilot",
        "Servers Required Monthly Critical C:\\x",
        "Pilot Baseline",
    ],
    "to_uid": [f"uid{n}" for n in range(N_ITEMS - 4)],
    "relation_type": [1, 1, 1, 1, 6, 2],
    "status": [0, 1, 2, 2, 2, 3, 3],
    "topic": [402, 500],
    "state_code": range(5),
    "state_name": ["Failed", "failed", "Waiting", "Up To Date", "Installed"],
    "flag": [1, 1, 2, 16, 64, 1024, 0],
    "locale": ["de-DE", "de-DE", "de-de", "fr-FR"],
    "entity": ["update", "update", "device", "other"],
    "components component": _COMPONENTS,
    "message_code": [669, 669, 700],
    "download_id": range(12),
    "byte_count": [0, -3 * 2**30, 1000, 2**29, 7 * 2**30],
    "package_id": ["K1", "K2", "k1"],
    "source_type": range(1, 6),
    "download_type": [0, 0, 0, 1],
    "boundary_group boundary_groups": _GROUPS,
    "role_type": [3, 3, 6],
    "package_type": [0, 0, 4],
    "package_state": [0, 1, 2, 3, 6],
    "feed": ["general", "unmet", "unknown", "error", "error", "other"],
    "status_type app_status_type": [1, 5, 5, 9],
    "enforcement_state": [1000, 5000],
    "error_code": [0, 5, 53, 67, 120, 1603, -2147024891],
}

# Table-specific value pools, which take precedence over _VALUES.
_VALUES_BY_TABLE = {
    "update_catalog": {"severity": [10, 8, 6, 2, 3]},
    "update_status": {
        "changed_at": [
            before_export(hours=hours) for hours in (700, 500, 25, 2, 1, 0.5, 0)
        ]
    },
    "change_feed": {
        "device_id": [1, 2, 3, 7, 7, 7, N_DEVICES + 1, *range(20, 30)],
        "update_id": [0, 0, 0, 1, 2, 3, 4],
        "is_deleted": [True, False, False, False],
        "topic": [402, 402, 402, 500],
        "state_code": [0, 0, 0, 0, 1, 2],
        "changed_at": [
            after_export(hours=hours, seconds=seconds)
            for hours in (1, 11.5, 60, 168)
            for seconds in (-1800, -0.25, 0, 0.5, 20, 61)
        ],
    },
    "status_messages": {
        "severity": [-1073741824, -1073741824, -1073741824, 1073741824],
        "logged_at": [
            datetime(1980, 1, 1),
            datetime(2000, 1, 1),
            *(
                before_export(hours=hours, minutes=5 * n)
                for hours in (24, 0.5, -3)
                for n in range(20)
            ),
            before_export(hours=24, seconds=-1),
        ],
    },
    "downloads": {
        "started_at": [
            datetime(2024, 1, 23),
            datetime(2024, 1, 30),
            datetime(2024, 1, 30, 0, 0, 1),
            *(
                before_export(hours=hours)
                for hours in (0.5, 24, 24.5, 48, 48.1, 190, 300, 700)
            ),
        ]
    },
    "site_systems": {"resource_type": ["Windows Azure", "WINDOWS AZURE ", "Rack", ""]},
}


class _MessyDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.values = {
            name: pool for names, pool in _VALUES.items() for name in names.split()
        }

    def rows(
        self, table: str, count: int, non_null_columns: str = "", **fixed_columns
    ) -> list[dict]:
        pools = {**self.values, **_VALUES_BY_TABLE.get(table, {})}
        columns = [
            column
            for column in get_declared_schema(table)
            if column.name not in fixed_columns
        ]
        return [
            {name: values[index] for name, values in fixed_columns.items()}
            | {
                column.name: self.value(
                    column.name,
                    column.dataType,
                    pools,
                    column.name not in non_null_columns.split(),
                )
                for column in columns
            }
            for index in range(count)
        ]

    def value(self, name: str, data_type: DataType, pools: dict, nullable: bool = True):
        if nullable and self.random.random() < 0.1:
            return None
        if isinstance(data_type, StructType):
            return {
                field.name: self.value(field.name, field.dataType, pools)
                for field in data_type
            }
        if isinstance(data_type, ArrayType):
            length = self.random.randint(
                0, 10 if name in ("relations", "packages") else 3
            )
            return [
                self.value(name, data_type.elementType, pools) for _ in range(length)
            ]
        if isinstance(data_type, BooleanType) and name not in pools:
            return self.random.random() < 0.7
        return self.random.choice(pools[name])

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables, enforcing only their key constraints."""
    generator = _MessyDataGenerator(seed)
    collection_ids = [f"FLT{n:05d}" for n in range(16)]
    membership_keys = [
        (collection_id, device_id)
        for collection_id in [*collection_ids[1:], "unlisted"]
        for device_id in generator.random.sample(range(N_DEVICES + 10), 50)
    ]
    member_collection_ids, member_device_ids = zip(*membership_keys)
    code_keys = [
        "State1702.1000",
        "State1702.4000",
        "Error5",
        "CH_ClientState1",
        "Check-1",
    ]
    code_keys += ["check-1 ", "CHECK-2", *(f"State{n}" for n in range(12))]
    server_paths = [
        f'["Display=\\\\{host}.example\\"]' for host in [*_NAMES, "xROLE001", "bdp00"]
    ]
    server_paths += ["no dot at all in this", "early.dot and more text"]

    collections = generator.rows("collections", 16, collection_id=collection_ids)
    profiles = [row["profile"] for row in collections if row["profile"]]
    for profile in profiles[1::4]:
        profile["label"] = "Servers.Patching.Required.Overall"
    code_names = generator.rows("code_names", len(code_keys), code_key=code_keys)
    code_names[-1].update(topic=402, state_code=0, flag=2048)
    required_feed_columns = "changed_at entity device_id is_deleted"
    return {
        "devices": generator.rows("devices", N_DEVICES, device_id=range(N_DEVICES)),
        "memberships": generator.rows(
            "memberships",
            len(membership_keys),
            collection_id=member_collection_ids,
            device_id=member_device_ids,
        ),
        "collections": collections,
        "update_catalog": generator.rows(
            "update_catalog",
            N_ITEMS,
            "item_kind",
            item_id=range(N_ITEMS),
            item_uid=[f"uid{n % (N_ITEMS - 6)}" for n in range(N_ITEMS)],
        ),
        "update_status": generator.with_copies(
            generator.rows("update_status", 1200, "device_id update_id")
        ),
        "change_feed": generator.with_copies(
            generator.rows("change_feed", 900, required_feed_columns, seq=range(900))
        ),
        "code_names": code_names,
        "status_messages": generator.with_copies(
            generator.rows("status_messages", 600, record_id=range(600))
        ),
        "downloads": generator.with_copies(
            generator.rows("downloads", 900, "download_id")
        ),
        "site_systems": generator.rows(
            "site_systems", len(server_paths), server_path=server_paths
        ),
        "app_assets": generator.with_copies(
            generator.rows("app_assets", 900, "assignment_id device_id feed")
        ),
        "directory_users": generator.rows("directory_users", 80, account_id=range(80)),
    }
