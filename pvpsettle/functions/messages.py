"""Log texts of the ISO 20022 messages exchanged for a settlement.

Amounts in the texts are truncated to whole units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col_of, whole_units

# Message types, in the order a settlement exchanges them.
FXTR_014 = "fxtr.014"  # trade instruction, received
CAMT_050 = "camt.050"  # liquidity credit transfer (reservation request), sent
CAMT_025 = "camt.025"  # receipt of the reservation, received
PACS_009 = "pacs.009"  # financial institution credit transfer, sent
PACS_002 = "pacs.002"  # payment status report, received
FXTR_017 = "fxtr.017"  # trade status notification, sent


def _text(*parts) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def instruction_text(buy_ccy="buy_currency", buy_amt="buy_amount",
                     sell_ccy="sell_currency", sell_amt="sell_amount") -> Column:
    return _text("<-- Received fxtr.014, Foreign Exchange Trade Instruction: buy ",
                 col_of(buy_ccy), " ", whole_units(buy_amt), " for ",
                 col_of(sell_ccy), " ", whole_units(sell_amt))


def notification_text(buy_ccy="buy_currency", buy_amt="buy_amount",
                      sell_ccy="sell_currency", sell_amt="sell_amount") -> Column:
    return _text("--> Sent fxtr.017, Foreign Exchange Trade Status And Details Notification: bought ",
                 col_of(buy_ccy), " ", whole_units(buy_amt), " for ",
                 col_of(sell_ccy), " ", whole_units(sell_amt))


def reservation_text(ccy, amt, payer) -> Column:
    return _text("--> Sent camt.050, Liquidity Credit Transfer: reserve ",
                 col_of(ccy), " ", whole_units(amt), " from ", col_of(payer))


def receipt_text(ccy, amt, payer) -> Column:
    return _text("<-- Received camt.025, Receipt: for liquidity reservation of ",
                 col_of(ccy), " ", whole_units(amt), " from ", col_of(payer))


def payment_text(ccy, amt, payer, payee) -> Column:
    return _text("--> Sent pacs.009, Financial Institution Credit Transfer: move ",
                 col_of(ccy), " ", whole_units(amt), " from ", col_of(payer), " to ", col_of(payee))


def status_report_text(ccy, amt, payer, payee) -> Column:
    return _text("<-- Received pacs.002, FI to FI Payment Status Report: moved ",
                 col_of(ccy), " ", whole_units(amt), " from ", col_of(payer), " to ", col_of(payee))
