"""A small synthetic dataset of edge cases: ties, boundary values, duplicates and malformed records."""

import json
from datetime import timedelta, timezone
from pathlib import Path
from random import Random

from tests import made_up as m
from wardhouse.staging.observation import LAB_SYSTEM
from wardhouse.terminology.value_sets import DIABETES, ED_VISIT, HBA1C

_PATIENT_IDS = [f"p{number}" for number in range(24)] + ["placeholder"] * 12
_LOAD_TIMES = [
    "2024-11-05",
    "2025-01-01",
    "2025-01-20",
    "2025-02-01",
    "2025-03-01",
    "2025-03-15",
]
_INVALID_TIMESTAMPS = [
    None,
    "unknown",
    "2024-02-30",
    "2024-06",
    "2024-06-01T10:00:00",
    "2024-06-01 10:00:00Z",
    20240601,
]

# Deliberately malformed documents.
MALFORMED_DOCUMENTS = [
    "",
    "null",
    "[]",
    '"text"',
    '{"entry": null}',
    '{"entry": []}',
    '{"entry": {"resource": {"resourceType": "Patient", "id": "p1"}}}',
    '{"entry": [null, 7, {}, {"resource": "text"}, {"resource": []}, {"resource": {}}]}',
    '{"entry": [{"resource": {"resourceType": "Patient", "id": "p1"',
    '{"entry": [{"resource": {"resourceType": "Patient", "id": "p1"}}]} {"entry": []}',
    "{'entry': [{'resource': {'resourceType': 'Patient', 'id': 'p1'}}]}",
]


class _BundleGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, default, *alternatives, odds: float = 0.2):
        return (
            self.random.choice(alternatives) if self.random.random() < odds else default
        )

    def time(self, timestamp) -> str:
        tz = timezone(timedelta(hours=self.random.choice([0, -8, 5.5])))
        return self.pick(
            timestamp.astimezone(tz).isoformat(),
            str(timestamp.date()),
            *_INVALID_TIMESTAMPS,
            odds=0.08,
        )

    def moment(self):
        base_time = m.at(
            self.random.choice(
                ["2023-12-30", "2024-03-01", "2024-03-31", "2024-06-01", "2024-12-30"]
            )
        )
        return base_time + timedelta(
            hours=12 * self.random.randrange(6),
            microseconds=self.pick(0, 1, 59_500_000),
        )

    def common(self, patient_id: str, id_prefix: str) -> dict:
        relative_ref = f"Patient/{patient_id}"
        references = [
            relative_ref,
            f"https://ehr.test/{relative_ref}/_history/1",
            "Group/1",
            "urn:uuid:p0",
        ]
        return {
            "id": self.pick(
                f"{id_prefix}{self.random.randrange(400)}", None, ..., odds=0.05
            ),
            "subject": self.pick(
                {"reference": self.pick(f"urn:uuid:{patient_id}", *references)},
                ...,
                "p1",
                odds=0.04,
            ),
        }

    def patient(self, patient_id: str) -> dict:
        mrn = m.identifier(f"MRN-{patient_id}")
        ssn_value = self.pick(f"S{self.random.randrange(12)}", "", "UNKNOWN", None)
        ssn = m.identifier(ssn_value, "urn:test:national", "SS")
        family = self.pick(
            "Smith",
            "Smyth",
            "SMÍTH",
            "Smit",
            "O'Smith",
            "Smiths",
            "Jones",
            "--",
            None,
            odds=0.7,
        )
        overrides = {
            "identifier": self.pick(
                [mrn],
                [mrn, ssn],
                [ssn, mrn, m.identifier("B")],
                [mrn, mrn],
                [ssn],
                odds=0.3,
            ),
            "name": [{"given": [self.pick("Zoë", "zoe", "Ann")], "family": family}],
            "gender": self.pick("female", "male", "Male", None),
            "birthDate": self.pick(
                "1970-06-15",
                "1949-01-01",
                "1948-12-31",
                "2006-12-31",
                "2007-01-01",
                "1961-04",
            ),
            "deceasedBoolean": self.pick(..., False, True, odds=0.1),
            "deceasedDateTime": self.pick(
                ..., None, "unknown", "2024-05-05T00:00:00Z", odds=0.06
            ),
        }
        if self.random.random() < 0.12:
            overrides[self.random.choice(["telecom", "extension", "address"])] = (
                self.random.choice([..., [], "x", {}])
            )
        return m.patient(self.pick(patient_id, None, odds=0.03), **overrides)

    def encounter(self, patient_id: str) -> dict:
        start = self.moment()
        end = start + timedelta(hours=self.pick(12, 0, -12, 24, 0.25, 3, odds=0.5))
        participants = [
            {
                "type": [m.codeable_concept(self.pick("PPRF", "ATND"))],
                "individual": {
                    "reference": self.pick(
                        "npi|111", "npi|222", "npi|333", "Practitioner/1", odds=0.6
                    )
                },
            }
            for _ in range(self.pick(1, 0, 2))
        ]
        return m.encounter(
            patient_id,
            self.time(start),
            self.time(end),
            self.pick(
                "EMER",
                "IMP",
                "IMP",
                "IMP",
                "AMB",
                "OBSENC",
                "EMER ",
                "VR",
                None,
                odds=0.65,
            ),
            status=self.pick("finished", "cancelled", "Finished", ..., odds=0.1),
            type=[
                self.pick(
                    m.codeable_concept("visit"),
                    m.codeable_concept("emergency"),
                    m.codeable_concept("emergency", system="x"),
                    odds=0.4,
                )
            ],
            participant=participants,
            serviceProvider=self.pick(
                {"reference": "org|north"},
                {"reference": "org|south"},
                {"reference": "x"},
                ...,
                odds=0.5,
            ),
            **self.common(patient_id, "e"),
        )

    def condition(self, patient_id: str) -> dict:
        code = self.pick(
            m.codeable_concept("diabetes"),
            m.codeable_concept("cold", "diabetes"),
            m.codeable_concept("diabetes", system=LAB_SYSTEM),
            m.codeable_concept("007"),
            m.codeable_concept("cold"),
            m.codeable_concept("diabetes", system=None),
            {"coding": "diabetes"},
            odds=0.6,
        )
        return m.condition(
            patient_id,
            code=code,
            clinicalStatus=m.codeable_concept(
                self.pick("active", "relapse", "resolved", "Active", None)
            ),
            onsetDateTime=self.time(self.moment()),
            onsetPeriod=self.pick(..., {"start": "2019-01-01"}),
            **self.common(patient_id, "c"),
        )

    def observation(self, patient_id: str) -> dict:
        edge_values = [
            9.0,
            9.01,
            3,
            20,
            2,
            15.75,
            16,
            55,
            1e21,
            "7.4",
            "7,4",
            "1e1",
            True,
            {"a": 1},
            None,
            None,
            None,
        ]
        return m.hba1c(
            patient_id,
            self.pick(round(self.random.uniform(5, 12), 1), *edge_values, odds=0.5),
            self.time(self.moment()),
            status=self.pick("final", "amended", "FINAL", ...),
            code=m.codeable_concept(
                self.pick("4548-4", "17856-6", "other"),
                system=self.pick(LAB_SYSTEM, None, odds=0.05),
            ),
            dataAbsentReason=self.pick(..., m.codeable_concept("error"), odds=0.4),
            referenceRange=self.pick(
                ..., [{"low": {"value": 6}}], [{"high": {"value": "9.0"}}], odds=0.5
            ),
            encounter={"reference": f"urn:uuid:e{self.random.randrange(400)}"},
            **self.common(patient_id, "o"),
        )

    def prescription(self, patient_id: str) -> dict:
        status = self.pick("active", "stopped", "cancelled", ..., odds=0.4)
        return m.prescription(
            patient_id,
            self.time(self.moment()),
            status=status,
            **self.common(patient_id, "m"),
        )

    def raw_row(self, *resources: dict, **overrides) -> dict:
        loaded_at = self.random.choice(_LOAD_TIMES)
        lineage = {
            "load_id": self.pick(
                f"load {loaded_at}", "long load", "another long load", odds=0.4
            ),
            "is_superseded": self.pick(False, True, odds=0.15),
            "source_system": self.pick("clinic", "hospital", odds=0.4),
        }
        return m.raw_row(*resources, loaded=loaded_at, **lineage | overrides)

    def chart(self) -> dict:
        patient_id = self.random.choice(_PATIENT_IDS)
        factories = [
            self.patient,
            *[self.encounter] * 5,
            self.condition,
            self.condition,
            *[self.observation] * 3,
        ]
        resources = [
            factory(patient_id)
            for factory in (*factories, self.prescription)
            if self.random.random() < 0.92
        ]
        resources += self.pick(
            [],
            resources[-3:],
            [self.patient(self.random.choice(_PATIENT_IDS))],
            [{"id": "untyped"}],
        )
        self.random.shuffle(resources)
        return self.raw_row(*resources)

    def providers(self, resource_type: str, identifiers: list[str]) -> dict:
        def make_provider(value: str) -> dict:
            name = f"Name {self.random.randrange(9)}"
            return {
                "resourceType": resource_type,
                "id": self.pick(f"id-{value}", "shared-id", None),
                "identifier": self.pick([{"value": value}], []),
                "name": (
                    name
                    if resource_type == "Organization"
                    else [{"given": [self.pick("Test", None)], "family": name}]
                ),
            }

        return self.raw_row(*map(make_provider, self.random.choices(identifiers, k=2)))


def _surgical_bundle() -> dict:
    references = ["urn:uuid:twice", "urn:uuid:nowhere", "Condition/twice", None]
    diagnoses = [
        {"condition": {"reference": target}, "use": m.codeable_concept("billing")}
        for target in references
    ]
    encounter = m.encounter("p1", kind="IMP", diagnosis=[*diagnoses, 5])
    procedure = {
        "resourceType": "Procedure",
        "subject": encounter["subject"],
        "code": m.codeable_concept("surgery"),
    }
    return m.raw_row(
        encounter,
        encounter,
        m.condition("p1", "cold", id="twice"),
        m.condition("p1", "flu", id="twice"),
        procedure | {"id": "once", "performedDateTime": "2024-12-31T23:00:00-08:00"},
        procedure
        | {
            "performedDateTime": "unknown",
            "performedPeriod": {"start": "2024-03-01", "end": "2024-03-02"},
        },
    )


def _landing_file_rows(generator: _BundleGenerator, loaded_filename: str) -> list[dict]:
    def make_bundle() -> str:
        return generator.chart()["raw_bundle"]

    lines = [
        make_bundle(),
        "",
        "  \t",
        *MALFORMED_DOCUMENTS[1:],
        make_bundle() + "\r",
        m.document(m.patient("é ")),
    ]
    return [
        *(
            m.landing_file_row(f"broken {index}.json", text)
            for index, text in enumerate(MALFORMED_DOCUMENTS)
        ),
        *(
            m.landing_file_row(name, make_bundle())
            for name in [
                "O'Neil a+b.json",
                "_x.json",
                ".y.json",
                "é:%20*[1].json",
                ".json",
            ]
        ),
        *(
            m.landing_file_row(name, make_bundle())
            for name in ["a.JSON", "a.json.tmp", loaded_filename, "again.json"]
        ),
        m.landing_file_row("again.json", make_bundle(), "2025-04-03"),
        m.landing_file_row(
            "pretty.json",
            json.dumps(json.loads(make_bundle()), indent=2) + "\n",
            "2025-04-02",
        ),
        *[
            m.landing_file_row(
                "batch.lines.json",
                "\n".join(lines).replace("\\u2028", " "),
                "2025-04-02",
            )
        ]
        * 2,
        m.landing_file_row("blank.lines.json", ""),
        m.landing_file_row("blank.lines.json", make_bundle(), "2025-04-04"),
        m.landing_file_row("spaces.json", " \r\n", "2025-04-05"),
        m.landing_file_row("last and empty.json", "", "2025-04-06"),
        m.landing_file_row(
            "practitionerInformation hospitalInformation.json",
            m.document({"resourceType": "Organization"}),
        ),
        m.landing_file_row("practitionerInformation1.json", "{", "2025-04-04"),
    ]


def _manifest_rows(generator: _BundleGenerator) -> list[dict]:
    malformed_messages = [
        '{"error_type": 7}',
        '{"error_type": "Cut',
        '["x"]',
        "",
        '{"error_type":"A"}x',
    ]
    messages = ['{"error_type": "Timeout"}', *malformed_messages]
    rows = [
        {
            "load_id": generator.pick(
                f"load {generator.random.choice(_LOAD_TIMES)}", "lost load"
            ),
            "stage_name": generator.pick(
                "patient", "organization", "practitioner", odds=0.6
            ),
            "rows_loaded": generator.pick(1, 0, 2, None, odds=0.6),
            "rows_rejected": generator.pick(0, 1, None, odds=0.5),
            "load_status": generator.pick(
                "LOADED", "PENDING", "FAILED", "PARTIAL", odds=0.6
            ),
            "error_message": generator.pick(None, *messages, odds=0.6),
            "datetime_loaded": m.at(
                generator.pick("2025-01-01T23:59:59", "2025-01-02", odds=0.5)
            ),
            "loaded_by": "tester",
            "loaded_role": "LOADER",
        }
        for _ in range(24)
    ]
    return rows + rows[:3]


def _terminology_release_rows() -> list[dict]:
    records = {
        "ref_value_sets.csv": [
            f'{DIABETES},"Diabetes, ""all""\nkinds",007,1.1',
            f"{DIABETES},,cold,1.1",
            f'{HBA1C}, padded ,17856-6,1.2\r\n{HBA1C},"",17856-6,1.2',
            f"{ED_VISIT},back\\slash,emergency,1.1",
            '9.9,"#new",NA,1.9\n#9,null,,\n9.9,"two\r\nlines", ,1.1',
        ],
        "ref_code_system_map.csv": [
            f"{m.CLINICAL_SYSTEM},1.1,",
            f"{LAB_SYSTEM},1.2,Lab",
            "a:alias,1.1,A",
            ",1.2,x",
        ],
    }
    return [
        m.landing_file_row(name, m.RELEASE_HEADERS[name] + "\n".join(lines))
        for name, lines in records.items()
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    generator = _BundleGenerator(seed)
    bundles = [generator.chart() for _ in range(90)]
    bundles += [
        generator.raw_row(raw_bundle=text, is_superseded=False)
        for text in MALFORMED_DOCUMENTS
    ]
    bundles.append(_surgical_bundle())
    bundles += [
        row | {"raw_bundle_id": f"copy of {row['raw_bundle_id']}"}
        for row in bundles[:8]
    ]
    edge_case_members = [
        m.member(DIABETES, "007", name="Diabetes "),
        m.member(DIABETES, None),
        m.member(DIABETES, "cold", None),
        m.member("2.2", "diabetes", name=f"set {DIABETES}"),
        *(m.member(oid, "x") | {"value_set_name": None} for oid in ("3.3", "4.4")),
    ]
    return m.write_tables(
        output_dir,
        raw_bundles=bundles,
        raw_organizations=[
            generator.providers("Organization", ["north", "east", "west"])
            for _ in range(6)
        ],
        raw_practitioners=[
            generator.providers("Practitioner", ["111", "222", "444"]) for _ in range(6)
        ],
        stage_files=_landing_file_rows(generator, bundles[0]["source_filename"]),
        load_manifest=_manifest_rows(generator),
        ref_value_sets=m.VALUE_SETS * 2 + edge_case_members,
        ref_code_system_map=m.CROSSWALK * 2,
        terminology_files=_terminology_release_rows(),
    )
