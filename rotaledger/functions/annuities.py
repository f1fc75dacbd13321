"""Internal rate of return (IRR) for a loan repaid in runs of equal installments."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MAX_STEPS = 60
_TOLERANCE = 1e-14

# With y = ln(growth factor), the discount factor for an installment k periods ahead is exp(-k y).
_RUN_PAYMENT_COUNT = "(run.last - run.first + 1)"
_RUN_PRESENT_VALUE = f"""run.amount * exp(-at.y * run.first)
    * if(run.first = run.last OR at.y = 0, {_RUN_PAYMENT_COUNT}, expm1(-at.y * {_RUN_PAYMENT_COUNT}) / expm1(-at.y))"""
_RUN_MACAULAY_DURATION = f"""if(abs(at.y) * (run.last - run.first) < 1e-6, (run.first + run.last) / 2,
    run.first + 1 / expm1(at.y) - {_RUN_PAYMENT_COUNT} / expm1(at.y * {_RUN_PAYMENT_COUNT}))"""


def solve_growth_factor(loan_col: str, repayments_col: str) -> Column:
    """Solve for the per-period factor x > 0 at which the repayments' present value equals the loan.

    `loan_col` holds a positive amount. `repayments_col` holds a non-empty array of
    `(first, last, amount)` doubles: a positive amount due in each period from `first` to `last`,
    counted from 1. The solution is unique.

    The log of the present value is convex and decreasing in log x. Newton's method starts at the
    highest factor at which a single installment repays the loan, which prevents overflow and
    ensures monotonic convergence from below. If the iteration limit is reached, the query fails
    instead of returning an unconverged value.
    """
    initial_guess = f"""array_max(transform({repayments_col}, run -> greatest(
        ln(run.amount / {loan_col}) / run.first, ln(run.amount / {loan_col}) / run.last)))"""
    newton_step = f"""aggregate(
        transform({repayments_col},
                  run -> struct({_RUN_PRESENT_VALUE} AS worth, {_RUN_MACAULAY_DURATION} AS mean_time)),
        struct(0D AS worth, 0D AS moment),
        (sums, run) -> struct(sums.worth + run.worth AS worth,
                              sums.moment + run.worth * run.mean_time AS moment),
        sums -> ln(sums.worth / {loan_col}) * sums.worth / sums.moment)"""
    return expr(f"""aggregate(
              sequence(1, {_MAX_STEPS}),
              struct({initial_guess} AS y, double('-inf') AS previous),
              (at, attempt) -> if(at.y - at.previous < {_TOLERANCE}, at,
                                  struct(at.y + {newton_step} AS y, at.y AS previous)),
              at -> if(at.y - at.previous < {_TOLERANCE}, exp(at.y),
                       raise_error('the growth factor has not converged')))""")
