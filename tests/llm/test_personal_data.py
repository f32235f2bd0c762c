import hashlib
import random
import re

from reviewlake.llm import personal_data
from tests.llm.rows import ODD_TEXTS, documents, saved

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def plain(text: str) -> dict:
    return {kind: [(m.start(), m.end()) for m in re.finditer(pattern, text) if valid(kind, m[0])]
            for kind, pattern in PATTERNS.items()}


def test_base_kinds_equal_a_plain_search():
    r = random.Random(11)
    bits = ["a", "b.c", "@", "@", ".", "-", "+", "+1", " ", "(", ")", "4", "12", "255", "256", "1.2.3.4", "\n", "é", "٣",
            "4111 1111 1111 1111", "4111111111111111", "x@y.z", "+1 (212) 555-0100", "0000000000000000", "%", "_", "007"]
    for _ in range(20_000):  # invented strings
        text = "".join(r.choices(bits, k=r.randint(1, 14)))
        found = sorted(personal_data.spans(text))
        got = {kind: [(s, e) for s, k, e in found if personal_data.KINDS[k] == kind] for kind in PATTERNS}
        assert got == plain(text), text


def test_addresses_and_accounts(spark):
    # Invented person, address and account number.
    text = "See https://ana:pw@files.example.org/x, or Account no. 1234-5678-90. https://example.org/help is nobody's."
    rows = personal_data.find_personal_data(documents(spark, [text])).first().found
    assert [(x.kind, text[x.start:x.end]) for x in rows if x.kind in ("address", "account")] == [
        ("address", "https://ana:pw@files.example.org/x"), ("account", "1234-5678-90")]


def test_cues_in_any_letter_case():
    # Invented numbers.
    for cue in ["Customer ID: ", "User ID: ", "user Id ", "Account Number: ", "Account No. ", "ACCOUNT NR. ", "iBan ", "\u0130\u0130 Konto "]:
        text = f"{cue}12345678 was closed"
        assert [(text[s:e], personal_data.KINDS[k]) for s, k, e in personal_data.spans(text)] == [("12345678", "account")], cue


def test_years_and_parts_of_words_are_no_accounts():
    # GB82 WEST 1234 5698 7654 32 is the usual example of the format; the other numbers are invented.
    for text, accounts in [("the Taliban 2001-2021 war", []), ("On account 2019 2020 figures", []),
                           ("Account: 2019 2020 was closed", ["2019 2020"]), ("account 2019-3344 was closed", ["2019-3344"]),
                           ("IBAN GB82 WEST 1234 5698 7654 32, thanks", ["GB82 WEST 1234 5698 7654 32"]),
                           ("IBAN GB83 WEST 1234 5698 7654 32, thanks", [])]:
        found = [text[s:e] for s, k, e in personal_data.spans(text) if personal_data.KINDS[k] == "account"]
        assert found == accounts, text


def test_every_document_gets_its_digest(spark, tmp_path):
    mail = "mail a.b@c.de or 10.0.0.1"
    texts = [*ODD_TEXTS, mail, mail, "@" * 50_000, "1" * 60_000, "a" * 60_000 + "@b"]
    job = personal_data.document_personal_data(spark, saved(spark, documents(spark, texts), tmp_path))
    got = job.orderBy("doc_id").collect()
    assert len(got) == len(texts)
    row = got[len(ODD_TEXTS)]
    assert row.spans == "email:5:13,ip:17:25" and (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 0)
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert got[0].spans == "" and got[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0
