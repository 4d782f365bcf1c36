"""Map titles in the shared dataset to ground-truth products, using a hand-written dictionary that no job has access to."""

from __future__ import annotations

import re
import unicodedata

# Product types and variants in the shared dataset.
KINDS = {
    "แชมพู": "shampoo",
    "ครีมอาบน้ำ": "body wash",
    "ยาสีฟัน": "toothpaste",
    "น้ำยาบ้วนปาก": "mouthwash",
    "น้ำหอม": "perfume",
    "ไนท์ครีม": "night cream",
    "แอมพูล": "ampoule",
    "โทนเนอร์": "toner",
    "โลชั่น": "lotion",
    "กันแดด": "sunscreen",
    "ลิปบาล์ม": "lip balm",
    "สครับ": "scrub",
    "โคลนพอกหน้า": "clay mask",
    "น้ำมันใส่ผม": "hair oil",
    "ทิชชู่เปียก": "wet wipes",
    "น้ำยาซักผ้า": "laundry liquid",
    "ยาอม": "lozenges",
    "กัมมี่": "gummies",
    "ผงโปรตีน": "protein powder",
    "ชาสมุนไพร": "herbal tea",
    "น้ำดื่ม": "water",
    "ไดร์เป่าผม": "hair dryer",
    "เครื่องพ่นไอน้ำ": "face steamer",
}
VARIANTS = {
    "มะนาว": "lime",
    "มะม่วง": "mango",
    "มะพร้าว": "coconut",
    "มะขาม": "tamarind",
    "มะลิ": "jasmine",
    "บัว": "lotus",
    "กุหลาบ": "ros",
    "ขิง": "ginger",
    "ขมิ้น": "turmeric",
    "ใบเตย": "pandan",
    "ไผ่": "bamboo",
    "ข้าว": "rice",
    "ว่านหางจระเข้": "aloe",
    "น้ำผึ้ง": "honey",
    "โอ๊ต": "oat",
    "ไข่มุก": "pearl",
    "เกลือทะเล": "sea",
    "ถ่าน": "charcoal",
    "เหล็ก": "iron",
    "เด็ก": "kid",
    "อ่อนโยน": "gentle",
    "เย็น": "cooling",
    "กันฝุ่น": "anti",
    "ทูอินวัน": "2-in",
}
# Suffixes of product line names.
ENDINGS = {"ร์ค": "rq", "นธ์": "nth", "ลิกซ์": "lyx", "วิน": "wyn", "สก์": "sk"}
THAI_TO_ENGLISH = KINDS | VARIANTS | ENDINGS


def regex_alternation(words) -> str:
    return "|".join(words)


_START = r"(?P<brand>[a-z]{7,})\S* \S+"
_SIZE = r"\(?(?P<size>[a-z]?[\d.]*\d)"
TITLE_PATTERNS = [
    rf"{_START}(?P<line>{regex_alternation(ENDINGS)}) (?P<kind>{regex_alternation(KINDS)}) (?P<variant>{regex_alternation(VARIANTS)}).*? {_SIZE}",
    rf"{_START}(?P<line>{regex_alternation(ENDINGS.values())}) (?P<variant>{regex_alternation(VARIANTS.values())}).*? "
    rf"(?P<kind>{regex_alternation(KINDS.values())}) {_SIZE}",
]


def parse_product(title: str) -> tuple | None:
    normalized = re.sub(
        r"\d",
        lambda digit: str(unicodedata.digit(digit[0])),
        " ".join(title.lower().split()),
    )
    if match := next(
        filter(
            None, (re.search(pattern, normalized[:120]) for pattern in TITLE_PATTERNS)
        ),
        None,
    ):
        return tuple(
            THAI_TO_ENGLISH.get(part, part)
            for part in match.group("brand", "line", "kind", "variant", "size")
        )
    return None
