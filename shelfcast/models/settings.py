"""``pyspark.ml`` tuning and persistence support for dataclass estimators."""

from collections.abc import Mapping
from dataclasses import fields, replace
from typing import Any, Self

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)

ParamMap = dict[Param, Any]

_PARAM_SUFFIX = "_param"


class Settings(Params, MLReadable, MLWritable):
    """Exposes fields as params: ``ridge.alpha`` is the value, ``ridge.alpha_param`` its ``Param``.

    Values are stored only in the fields. ``set`` and ``copy`` run the constructor's validation.
    """

    def __getattr__(self, name: str) -> Param:
        if name.endswith(_PARAM_SUFFIX) and name.removesuffix(
            _PARAM_SUFFIX
        ) in _field_values(self):
            return Param(self, name, f"a setting of {type(self).__name__}")
        raise AttributeError(f"{type(self).__name__} has no attribute {name}")

    @property
    def params(self) -> list[Param]:
        return [self.getParam(name + _PARAM_SUFFIX) for name in _field_values(self)]

    def isSet(self, param: str | Param) -> bool:
        return self._resolveParam(param) in self.params

    def getOrDefault(self, param: str | Param) -> Any:
        return getattr(self, self._resolveParam(param).name.removesuffix(_PARAM_SUFFIX))

    def explainParam(self, param: str | Param) -> str:
        param = self._resolveParam(param)
        return f"{param.name}: {param.doc} (current: {self.getOrDefault(param)})"

    def extractParamMap(self, extra: ParamMap | None = None) -> ParamMap:
        return {param: self.getOrDefault(param) for param in self.params} | (
            extra or {}
        )

    def set(self, param: str | Param, value: Any) -> None:
        vars(self).update(vars(self.copy({self._resolveParam(param): value})))

    def copy(self, extra: ParamMap | None = None) -> Self:
        """Return a copy with the overrides in ``extra``, which may also target ensemble members."""

        def copy_nested(value: Any) -> Any:
            if isinstance(value, Mapping):
                return {name: copy_nested(member) for name, member in value.items()}
            return value.copy(extra) if isinstance(value, Estimator) else value

        param_map = self.extractParamMap(extra)
        values = {
            name: param_map[param]
            for name, param in zip(_field_values(self), self.params)
        }
        copied = replace(self, **copy_nested(values))
        copied.uid = self.uid
        return copied

    def write(self) -> MLWriter:
        return _SettingsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _SettingsReader(cls)


def _field_values(settings: Settings) -> dict[str, Any]:
    return {field.name: getattr(settings, field.name) for field in fields(settings)}


class _SettingsWriter(MLWriter):
    """Writes plain values to the metadata and nested estimators to subdirectories."""

    def __init__(self, settings: Settings):
        super().__init__()
        self.settings = settings

    def saveImpl(self, path: str) -> None:
        metadata = {
            "settings": self._describe(_field_values(self.settings), f"{path}/settings")
        }
        DefaultParamsWriter.saveMetadata(
            self.settings, path, self.sparkSession, metadata
        )

    def _describe(self, value: Any, path: str) -> dict[str, Any]:
        if isinstance(value, Mapping):
            entries = enumerate(value.items())
            return {
                "each": {
                    key: self._describe(v, f"{path}/{i}") for i, (key, v) in entries
                }
            }
        if isinstance(value, Estimator):
            value.save(path)
            return {"estimator": value.uid}
        return {"value": value}


class _SettingsReader(MLReader):
    def __init__(self, kind: type[Settings]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Settings:
        class_name = f"{self.kind.__module__}.{self.kind.__name__}"
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession, class_name)
        settings = self.kind(**self._restore(metadata["settings"], f"{path}/settings"))
        settings.uid = metadata["uid"]
        return settings

    def _restore(self, metadata: dict[str, Any], path: str) -> Any:
        if "each" in metadata:
            entries = enumerate(metadata["each"].items())
            return {
                key: self._restore(value, f"{path}/{i}") for i, (key, value) in entries
            }
        if "estimator" in metadata:
            return DefaultParamsReader.loadParamsInstance(path, self.sparkSession)
        return metadata["value"]
