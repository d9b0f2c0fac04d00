"""Sample data: four customers, eleven sales and the expected report. Names and addresses are synthetic."""

CUSTOMERS = [
    "123#Alder Works#1 Elm St Sunford CA#00001",
    "456#Birch Supply#2 Oak St Coldwick AK#00002",
    "789#Cedar Foods#3 Ash St Warmby AL#00003",
    "101112#Dogwood Co#4 Fir St Rainton OR#00004",
]

SALES = [
    "1454284800#123#123456",
    "1501552800#789#123457",
    "1501552800#789#123457",
    "1501552800#789#123457",
    "1454284800#123#123456",
    "1552824000#123#123456",
    "1454324400#123#123456",
    "1470020400#456#123458",
    "1470024000#789#123459",
    "1470024000#789#123459",
    "1552798800#123#123456",
]

# Expected report for SALES in the classic layout, with dates and hours in UTC.
EXPECTED_REPORT = [
    "state#year#month#day#hour#sales",
    "AK#####123458",
    "AK#2016#####123458",
    "AK#2016#8###123458",
    "AK#2016#8#1##123458",
    "AK#2016#8#1#3#123458",
    "AL#####617289",
    "AL#2016#####246918",
    "AL#2016#8###246918",
    "AL#2016#8#1##246918",
    "AL#2016#8#1#4#246918",
    "AL#2017#####370371",
    "AL#2017#8###370371",
    "AL#2017#8#1##370371",
    "AL#2017#8#1#2#370371",
    "CA#####617280",
    "CA#2016#####370368",
    "CA#2016#2###370368",
    "CA#2016#2#1##370368",
    "CA#2016#2#1#0#246912",
    "CA#2016#2#1#11#123456",
    "CA#2019#####246912",
    "CA#2019#3###246912",
    "CA#2019#3#17##246912",
    "CA#2019#3#17#12#123456",
    "CA#2019#3#17#5#123456",
]
