"""Hand-built vocabulary, taxonomy and cases for the tagging and salary tests.

The terms are a 35-term subset of the production vocabulary in its relative
order; every text below is made up for the tests.
"""

VOCAB = {
    "frameworks": ["Docker", "Kubernetes", "MySQL", ".NET", "Spring", "Django", "ASP.NET", "Git", " Redis", "WPF"],
    "languages": ["Python", " A+ ", "JavaScript", " C ", "Pro*C", "Java", " Go ", "Rust", "C#"],
    "design_patterns": ["MVC", " Singleton", " WPF", "Microservice"],
    "skills": ["Jira", " AI ", "Machine Learning", "kiểm thử", "Git", "phần cứng", "smart contract", "Linux",
               "Photoshop", "Word", "thuật toán", "Excel"],
}
REGEX_TERMS = {".NET", "ASP.NET", "Pro*C"}

TAXONOMY = [
    (" AI", "AI"), ("Machine Learning", "AI"), ("smart contract", "blockchain_crypto"),
    ("phần cứng", "hardware"), ("Word", "office"), ("Excel", "office"), ("Photoshop", "photoshop"),
    ("thuật toán", "programming_basic"), ("kiểm thử", "tester"), ("Git", "version_control"),
]

# (case, description, requirements, frameworks, languages, design_patterns, skills)
TAG_CASES = [
    ("t0", "Build Django services in Python", "docker, MySQL, Git, Linux",
     ["Docker", "MySQL", "Django", "Git"], ["Python"], [], ["Git", "Linux"]),
    ("t1", "JavaScript and more javascript", "ASP.NET MVC, C#",
     [".NET", "ASP.NET"], ["JavaScript", "Java", "C#"], ["MVC"], []),
    ("t2", "Run Kubernetes", "a digital process we trust",
     ["Kubernetes", ".NET", "Git"], ["Pro*C", "Rust"], [], ["Git"]),
    ("t3", "We use Go", "C and Pro*C", [], [" C ", " Go "], [], []),
    ("t4", "Go, C, Redis", "we like Go", [" Redis"], [], [], []),
    ("t5", "Applied AI and Machine", "Learning with Jira", [], [], [], ["Jira", " AI ", "Machine Learning"]),
    ("t6", "KIỂM THỬ phần cứng", "Thuật toán", [], [], [], ["kiểm thử", "phần cứng", "thuật toán"]),
    ("t7", "excellent password habits", "Photoshop, smart contract",
     [], [], [], ["smart contract", "Photoshop", "Word", "Excel"]),
    ("t8", "Spring microservices, WPF", "Singleton, grade A+ work",
     ["Spring", "WPF"], [" A+ "], [" Singleton", " WPF", "Microservice"], []),
    ("t9", "", "", [], [], [], []),
    ("t10", None, "Python", [], ["Python"], [], []),
]

# (case, benefits, expected buckets)
SALARY_CASES = [
    ("s0", "Lương 15 triệu", [15]),
    ("s1", "Thu nhập 8-17 triệu", [5, 10, 15]),
    ("s2", "10 - 15 triệu đồng", [10, 15]),
    ("s3", "Up to 25M", [25]),
    ("s4", "12.000.000 VND", [10]),
    ("s5", "18,000,000", [15]),
    ("s6", "$1500", [30]),
    ("s7", "1.500 USD", [30]),
    ("s8", "1000$", [20]),
    ("s9", "800 usd", [15]),
    ("s10", "$5000", [100]),
    ("s11", "150 TRIỆU", [100]),
    ("s12", "90-150 triệu", [90, 95, 100]),
    ("s13", "１５ triệu", [15]),
    ("s14", "Lương tháng 13, du lịch", []),
    ("s15", "", []),
    ("s16", "Lương từ 10 triệu", [0, 10]),
    ("s17", "Lương từ 9.500.000", [5]),
    ("s18", "Phụ cấp 500.000 đồng", [0]),
    ("s19", "$1,500", [0]),
    ("s20", "1,500 USD", [10]),
    ("s21", "500-1000 USD", [20]),
    ("s22", "$500 - $1000", [10, 20]),
    ("s23", "10 triệu - 20 triệu", [10, 20]),
    ("s24", "10.000.000 - 20.000.000 đồng", [10, 20]),
    ("s25", "120-150 triệu", []),
    ("s26", "20-10 triệu", []),
    ("s27", "7.5 triệu", []),
    ("s28", "7.5 triệu đồng", [75]),
    ("s29", "8 triệu", []),
    ("s30", "Review every 12 months", [10]),
    ("s31", "1000 Usd", []),
    ("s32", "12.500.000 VND", []),
    ("s33", "5-10-20 triệu", []),
    ("s34", None, []),
]

# Bucket -> postings over s0-s34.
SALARY_DISTRIBUTION = {0: 3, 5: 2, 10: 9, 15: 6, 20: 5, 25: 1, 30: 2, 75: 1, 90: 1, 95: 1, 100: 3}

# Category -> mentions over t0-t10.
CATEGORY_COUNTS = {"AI": 1, "blockchain_crypto": 1, "hardware": 1, "office": 2, "photoshop": 1,
                   "programming_basic": 1, "tester": 1, "version_control": 2}


def vocab_rows():
    return [(family, i, term, term in REGEX_TERMS)
            for family, terms in VOCAB.items() for i, term in enumerate(terms)]


def postings_rows(texts):
    """Postings rows from (description, requirements, benefits) triples."""
    import datetime as dt
    base = dt.datetime(2026, 3, 1, 8, 0, 0)
    rows = []
    for i, (desc, req, ben) in enumerate(texts):
        ts = base + dt.timedelta(hours=i)
        rows.append((i, f"Company {i % 3}", desc, req, ben, None, ts, ts + dt.timedelta(hours=1)))
    return rows
