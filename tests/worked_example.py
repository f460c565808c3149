"""A synthetic delivery and vocabulary, with the expected annotations and report computed by hand."""

from tests.helpers import record_xml

VOCABULARY = """\
D900001,Cells,A11
D900002,Blood Cells,A11.118
D900002,Blood Cells,A15.145.229
D900003,Leukocytes,A11.118.637
D900003,Leukocytes,A15.145.229.637
D900003,Leukocytes,A15.382.490
D900004,"Cell Line, Tumor",A11.251.210.190
D900004,"Cell Line, Tumor",A11.251.860.180
D900005,"Cells, Cultured",A11.251
D900006,Neoplasms,C04
D900007,Near Miss,A110.5
"""

_MAJOR_QUALIFIER = (
    '<QualifierName UI="Q900001" MajorTopicYN="Y">metabolism</QualifierName>'
)

ELEMENTS = [
    record_xml(101, "D900003", "D900002").replace('"N"', '"Y"', 1),
    record_xml(102, "D900004", "D900002", "D999999").replace(
        "</MeshHeading>", f"{_MAJOR_QUALIFIER}</MeshHeading>", 1
    ),
    "<ArticleRecord><MedlineCitation><PMID>103</PMID></MedlineCitation></ArticleRecord>",
    record_xml(104, "D900003", inside="<Comments><PMID>999</PMID></Comments>"),
    record_xml(104, "D900002").replace(' MajorTopicYN="N"', "").replace('"1"', '"2"'),
    record_xml(105, "D900001", "D900006", "D900007").replace('"N"', '"Y"', 1),
    "<BookRecord><BookDocument><PMID>106</PMID></BookDocument></BookRecord>",
    "<DeleteCitation><PMID>101</PMID></DeleteCitation>",
]

ROWS_PER_HEADING = {
    (101, "D900003", "Y"): 9,
    (101, "D900002", "N"): 5,
    (102, "D900004", "N"): 6,
    (102, "D900002", "N"): 5,
    (104, "D900003", "N"): 9,
    (104, "D900002", None): 5,
    (105, "D900001", "Y"): 1,
    (105, "D900006", "N"): 1,
    (105, "D900007", "N"): 2,
}

REPORT = """\
A11.118,Blood Cells,3
A11.118.637,Leukocytes,2
A11.251,"Cells, Cultured",1
A11.251.210,,1
A11.251.210.190,"Cell Line, Tumor",1
A11.251.860,,1
A11.251.860.180,"Cell Line, Tumor",1
"""
