"""A minimal chit fund dataset that each test extends with only the rows it needs."""

from datetime import datetime, timedelta

from tests.books import Books

CUTOFF = datetime(2024, 6, 30)
SECOND = timedelta(seconds=1)
TICKET = {"groupid": 1, "tktno": 1}


def days(count: int) -> timedelta:
    return timedelta(days=count)


def make_winning_bids(tktno: int, discount: int = 0) -> list[dict]:
    return [{"tktno": tktno, "is_prizedmember": 1, "maxaucdisc": discount}]


class Fund(Books):
    """A dataset with one group of ten installments of 100, in which member 1 holds ticket 1."""

    def __init__(self, **group_overrides) -> None:
        super().__init__()
        group_defaults = {
            "duration": 10,
            "emdue": 100,
            "amount": 1000,
            "is_finished": 0,
        }
        self.add("areas").add("chit_groups", **group_defaults | group_overrides)
        self.enrol(1)

    def enrol(self, member: int, **overrides) -> "Fund":
        self.add("members", area_id=1, fcno=member, **overrides)
        late_fee_rates = {"pm_late_fee_perc": 73, "npm_late_fee_perc": 36.5}
        return self.add(
            "holders",
            groupid=1,
            memberid=member,
            tktno=member,
            emdue=100,
            **late_fee_rates
        )

    def plan(self, instno: int | None, auction_date, due_amount) -> "Fund":
        return self.add(
            "estimates",
            groupid=1,
            instno=instno,
            auctiondate=auction_date,
            dueamount=due_amount,
        )

    def auction(self, installno: int, auction_date, **overrides) -> "Fund":
        return self.add(
            "auctions",
            groupid=1,
            installno=installno,
            auctiondate=auction_date,
            **overrides
        )

    def pay(
        self,
        first_installment: int,
        last_installment: int,
        paid_at="2024-01-01",
        **overrides
    ) -> "Fund":
        receipt = {
            "installfrom": first_installment,
            "installto": last_installment,
            "receipt_date": paid_at,
        }
        return self.add(
            "receipts", **{**TICKET, "group_member_id": 1, **receipt, **overrides}
        )

    def entry(self, transaction_date, member: int = 1, **amounts) -> "Fund":
        return self.add(
            "running_account",
            group_id=-1,
            member_id=member,
            transaction_date=transaction_date,
            **amounts
        )
