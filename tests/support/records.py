"""Test record factories with overridable defaults. All names and numbers are synthetic."""

from datetime import date, datetime

TODAY = date(2024, 1, 15)
NOON = datetime(2024, 1, 15, 12)


def customer(customer_id: str, **overrides) -> dict:
    required_fields = {
        "first_name": "Ada",
        "last_name": customer_id,
        "account_status": "ACTIVE",
    }
    return {
        "customer_id": customer_id,
        **required_fields,
        "last_updated": NOON,
        **overrides,
    }


def update(
    update_id: int, customer_id: str, last_updated: datetime, **overrides
) -> dict:
    return customer(
        customer_id, update_id=update_id, last_updated=last_updated, **overrides
    )


def version(
    surrogate_key: int,
    customer_id: str,
    start_date: date,
    end_date: date | None = None,
    **overrides,
) -> dict:
    return {
        "dim_customer_sk": surrogate_key,
        "customer_id": customer_id,
        "full_name": f"Ada {customer_id}",
        "account_status": "ACTIVE",
        "eff_start_date": start_date,
        "eff_end_date": end_date,
        "is_current": int(end_date is None),
        **overrides,
    }


def application(application_id: str, customer_id: str, **overrides) -> dict:
    return {
        "application_id": application_id,
        "customer_id": customer_id,
        "loan_type": "AUTO",
        "requested_amount": 20_000.0,
        "term_months": 60,
        "interest_rate": 6.0,
        "annual_income": 60_000.0,
        "credit_score": 700,
        "application_date": TODAY,
        "status": "PENDING_REVIEW",
        **overrides,
    }


def score(application_id: str, scored_at: datetime, **overrides) -> dict:
    return {
        "application_id": application_id,
        "customer_id": "X1",
        "risk_score": 10,
        "risk_tier": "HIGH",
        "dti_ratio": 0.5,
        "decision": "AUTO_DECLINE",
        "decision_factors": "retired model",
        "scored_at": scored_at,
        **overrides,
    }


def adverse_action(application_id: str, day: date, notice_sent: str = "Y") -> dict:
    return {
        "application_id": application_id,
        "adverse_action_code": "CREDIT",
        "adverse_action_date": day,
        "notice_sent": notice_sent,
    }


def bill(loan_id: str, amount: float, due_date: date = TODAY, **overrides) -> dict:
    return {
        "loan_id": loan_id,
        "customer_id": "X1",
        "outstanding_balance": 9000.0,
        "monthly_payment_due": amount,
        "due_date": due_date,
        "days_past_due": 0,
        **overrides,
    }


def payment(
    payment_id: str, loan_id: str, amount: float, day: date = TODAY, **overrides
) -> dict:
    return {
        "payment_id": payment_id,
        "loan_id": loan_id,
        "customer_id": "X1",
        "payment_amount": amount,
        "payment_date": day,
        "payment_method": "ACH",
        "reconciled": "N",
        "received_at": NOON,
        **overrides,
    }


def report(report_id: str, report_data: str, generated_at: datetime = NOON) -> dict:
    return {
        "report_id": report_id,
        "report_type": "CALL",
        "quarter": "Q1-2024",
        "generated_at": generated_at,
        "report_data": report_data,
    }


def file_lines(file_name: str, *lines: str) -> list[dict]:
    numbered_lines = enumerate(["header", *lines], start=1)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
