"""Schemas of the billing records.

Field names and order are fixed by the billing APIs and the usage export, and
are written out here once and used everywhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 52 fields of a daily usage record, in usage-table order, with their
# stored types. The table adds ``billing_month`` (date) as the 53rd column.
USAGE_FIELDS: list[tuple[str, str]] = [
    ("PartnerId", "string"),
    ("PartnerName", "string"),
    ("CustomerId", "string"),
    ("CustomerName", "string"),
    ("CustomerDomainName", "string"),
    ("CustomerCountry", "string"),
    ("MpnId", "string"),
    ("Tier2MpnId", "string"),
    ("ProductId", "string"),
    ("SkuId", "string"),
    ("AvailabilityId", "string"),
    ("SkuName", "string"),
    ("ProductName", "string"),
    ("PublisherName", "string"),
    ("PublisherId", "string"),
    ("SubscriptionDescription", "string"),
    ("SubscriptionId", "string"),
    ("ChargeStartDate", "timestamp"),
    ("ChargeEndDate", "timestamp"),
    ("UsageDate", "date"),
    ("MeterType", "string"),
    ("MeterCategory", "string"),
    ("MeterId", "string"),
    ("MeterSubCategory", "string"),
    ("MeterName", "string"),
    ("MeterRegion", "string"),
    ("Unit", "string"),
    ("ResourceLocation", "string"),
    ("ConsumedService", "string"),
    ("ResourceGroup", "string"),
    ("ResourceURI", "string"),
    ("ChargeType", "string"),
    ("UnitPrice", "double"),
    ("Quantity", "double"),
    ("UnitType", "string"),
    ("BillingPreTaxTotal", "double"),
    ("BillingCurrency", "string"),
    ("PricingPreTaxTotal", "double"),
    ("PricingCurrency", "string"),
    ("ServiceInfo1", "string"),
    ("ServiceInfo2", "string"),
    ("Tags", "string"),
    ("AdditionalInfo", "string"),
    ("EffectiveUnitPrice", "double"),
    ("PCToBCExchangeRate", "double"),
    ("PCToBCExchangeRateDate", "timestamp"),
    ("EntitlementId", "string"),
    ("EntitlementDescription", "string"),
    ("PartnerEarnedCreditPercentage", "double"),
    ("CreditPercentage", "double"),
    ("CreditType", "string"),
    ("BenefitType", "string"),
]

USAGE_FIELD_NAMES: list[str] = [name for name, _ in USAGE_FIELDS]
USAGE_TABLE_COLUMNS: list[str] = USAGE_FIELD_NAMES + ["billing_month"]

_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}

USAGE_TABLE_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind]) for name, kind in USAGE_FIELDS]
    + [T.StructField("billing_month", T.DateType())]
)

# Usage JSON is read with every field as text first, so that quoted numbers
# and unexpected value types never turn a record into a parse failure; the
# typed columns are derived from the text afterwards.
USAGE_RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in USAGE_FIELD_NAMES])

# Fields of an invoice line as the line-items API returns them, in order.
LINE_FIELDS: list[str] = [
    "partnerId",
    "customerId",
    "customerName",
    "customerDomainName",
    "customerCountry",
    "invoiceNumber",
    "mpnId",
    "orderId",
    "orderDate",
    "productId",
    "skuId",
    "availabilityId",
    "skuName",
    "productName",
    "chargeType",
    "unitPrice",
    "effectiveUnitPrice",
    "unitType",
    "quantity",
    "subtotal",
    "taxTotal",
    "totalForCustomer",
    "currency",
    "publisherName",
    "subscriptionId",
    "subscriptionDescription",
    "chargeStartDate",
    "chargeEndDate",
    "termAndBillingCycle",
    "billingFrequency",
    "subscriptionStartDate",
    "subscriptionEndDate",
    "priceAdjustmentDescription",
    "attributes",
    "productQualifiers",
    "pcToBCExchangeRate",
    "pricingCurrency",
]

# Line fields the extracts drop as noise, and the nested ones among them.
NOISE_FIELDS: tuple[str, ...] = ("priceAdjustmentDescription", "attributes", "productQualifiers")
NESTED_LINE_FIELDS: tuple[str, ...] = ("attributes", "productQualifiers")
SUBSCRIPTION_DATE_FIELDS: tuple[str, ...] = ("subscriptionStartDate", "subscriptionEndDate")

# Fields of an invoice item in the invoice listing, in order.
INVOICE_FIELDS: list[str] = [
    "id",
    "invoiceDate",
    "billingPeriodStartDate",
    "billingPeriodEndDate",
    "totalCharges",
    "paidAmount",
    "currencyCode",
    "currencySymbol",
    "invoiceType",
    "documentType",
    "billingProfileId",
    "pdfDownloadLink",
]


def line_fields_without(*dropped: str) -> list[str]:
    """Line fields in API order, minus the given ones."""
    return [name for name in LINE_FIELDS if name not in dropped]
