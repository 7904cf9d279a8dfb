"""Per-warehouse settings: calendar, base currency and display labels."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from starmart.functions.dates import Calendar

# Spanish labels for the source system's English names and codes.
_TERRITORIES = {
    "Northwest": "Noroeste",
    "Northeast": "Noreste",
    "Central": "Centro",
    "Southwest": "Suroeste",
    "Southeast": "Sureste",
    "Canada": "Canadá",
    "France": "Francia",
    "Germany": "Alemania",
    "Australia": "Australia",
    "United Kingdom": "Reino Unido",
}
_TERRITORY_GROUPS = {
    "North America": "América del Norte",
    "Europe": "Europa",
    "Pacific": "Pacífico",
}
_TERRITORY_COUNTRIES = {
    "US": "Estados Unidos",
    "CA": "Canadá",
    "FR": "Francia",
    "DE": "Alemania",
    "GB": "Reino Unido",
    "AU": "Australia",
}
_COLORS = {
    "Black": "Negro",
    "Blue": "Azul",
    "Grey": "Gris",
    "Red": "Rojo",
    "White": "Blanco",
    "Yellow": "Amarillo",
    "Silver": "Plateado",
    "Silver/Black": "Plateado/Negro",
    "Multi": "Multicolor",
}
_JOB_TITLES = {
    "Sales Representative": "Representante de Ventas",
    "North American Sales Manager": "Gerente de Ventas en América del Norte",
    "Pacific Sales Manager": "Gerente de Ventas del Pacífico",
    "European Sales Manager": "Gerente de Ventas de Europa",
}
_GENDERS = {"M": "Masculino", "F": "Femenino"}

# Spanish names in order: statuses from code 1, months from January, weekdays from Monday.
_STATUSES = ("En proceso", "Aprobado", "En espera", "Rechazado", "Enviado", "Cancelado")
_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
_WEEKDAYS = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")
_QUARTERS = ("1er Trimestre", "2do Trimestre", "3er Trimestre", "4to Trimestre")
_SEMESTERS = ("1er Semestre", "2do Semestre")

# The source system's order status codes.
IN_PROCESS, APPROVED, ON_HOLD, REJECTED, SHIPPED, CANCELLED = range(1, 7)


@dataclass(frozen=True)
class DisplayLabels:
    """All display labels stored in the warehouse. The defaults are Spanish."""

    territories: Mapping[str, str] = field(default_factory=_TERRITORIES.copy)
    territory_groups: Mapping[str, str] = field(default_factory=_TERRITORY_GROUPS.copy)
    territory_countries: Mapping[str, str] = field(
        default_factory=_TERRITORY_COUNTRIES.copy
    )

    colors: Mapping[str, str] = field(default_factory=_COLORS.copy)
    other_color: str = "Sin color definido"
    no_size: str = "Producto sin variación de tamaño"
    made: str = "Fabricado"
    bought: str = "Comprado"

    job_titles: Mapping[str, str] = field(default_factory=_JOB_TITLES.copy)
    other_job_title: str = "No aplica"
    genders: Mapping[str, str] = field(default_factory=_GENDERS.copy)
    other_gender: str = "No especificado"
    salaried: str = "Asalariado"
    not_salaried: str = "No Asalariado"

    statuses: Sequence[str] = _STATUSES
    other_status: str = "Desconocido"
    online: str = "Internet"
    in_person: str = "Presencial"

    months: Sequence[str] = _MONTHS
    weekdays: Sequence[str] = _WEEKDAYS
    quarters: Sequence[str] = _QUARTERS
    semesters: Sequence[str] = _SEMESTERS

    no_country: str = "Sin país asignado"
    no_state: str = "Sin estado asignado"
    no_city: str = "Sin ciudad asignada"
    no_territory: str = "Sin territorio asignado"
    undefined: str = "No definido"
    online_seller: str = "Venta en línea"
    unknown_product: str = "Producto desconocido"

    def status(self, code: int) -> str:
        return self.statuses[code - 1]


@dataclass(frozen=True)
class Settings:
    """Warehouse settings. `calendar` is the date dimension's range; source prices are in `base_currency`."""

    calendar: Calendar = Calendar(date(2011, 1, 1), date(2014, 12, 31))
    base_currency: str = "USD"
    labels: DisplayLabels = field(default_factory=DisplayLabels)

    def to_json(self) -> dict[str, Any]:
        return {
            "calendar": [
                self.calendar.first_day.isoformat(),
                self.calendar.last_day.isoformat(),
            ],
            "base_currency": self.base_currency,
            "labels": asdict(self.labels),
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "Settings":
        """Deserialize settings from the `to_json` format. Missing keys use their defaults."""
        kwargs = dict(data)
        if "calendar" in kwargs:
            kwargs["calendar"] = Calendar(*map(date.fromisoformat, kwargs["calendar"]))
        labels = kwargs.pop("labels", {})
        labels = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in labels.items()
        }
        return cls(labels=DisplayLabels(**labels), **kwargs)
