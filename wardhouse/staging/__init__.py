"""Staging layer: typed, flattened rows for the five resource types that the marts are built from."""

from wardhouse.staging.condition import CONDITION
from wardhouse.staging.encounter import ENCOUNTER
from wardhouse.staging.medication_request import MEDICATION_REQUEST
from wardhouse.staging.model import Model, Staged, flatten, stage
from wardhouse.staging.observation import OBSERVATION, observation_model
from wardhouse.staging.patient import PATIENT
from wardhouse.staging.resources import (
    live_bundles,
    outlines,
    select_resources,
    subjects,
    whole_resources,
)

MODELS = (PATIENT, ENCOUNTER, CONDITION, OBSERVATION, MEDICATION_REQUEST)
CLINICAL_MODELS = (ENCOUNTER, CONDITION, OBSERVATION, MEDICATION_REQUEST)

__all__ = [
    "CLINICAL_MODELS",
    "CONDITION",
    "ENCOUNTER",
    "MEDICATION_REQUEST",
    "MODELS",
    "OBSERVATION",
    "PATIENT",
    "Model",
    "Staged",
    "flatten",
    "live_bundles",
    "observation_model",
    "outlines",
    "select_resources",
    "stage",
    "subjects",
    "whole_resources",
]
